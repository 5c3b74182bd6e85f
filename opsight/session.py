"""Session helpers: a sensible local session and the shared work folder."""

from __future__ import annotations

import hashlib
import os
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

WORK_DIR_CONF = "opsight.work.dir"
# Bumped whenever stored state (fitted models, stream checkpoints) changes shape
# or meaning, so state written by an older version is never picked up.
STATE_VERSION = "7"

_kept: ContextVar[list | None] = ContextVar("kept", default=None)


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  app_name: str = "opsight") -> SparkSession:
    """A local session tuned for small tables: AQE on, UI off, UTC clock."""
    parts = shuffle_partitions or cores
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(parts))
        .config("spark.default.parallelism", str(parts))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints, fitted state and written tables.

    Uses ``opsight.work.dir`` when set, else the cluster's
    ``spark.checkpoint.dir``.  Only a local-mode session without either gets a
    fresh folder of its own (a local master means a single machine).
    """
    conf = spark.conf.get(WORK_DIR_CONF, None)
    if conf:
        return conf.rstrip("/")
    ckpt = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if ckpt:
        base = ckpt.rstrip("/") + f"/opsight-v{STATE_VERSION}"
    else:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir (a folder every executor can reach) "
                "before running jobs that write state")
        base = tempfile.mkdtemp(prefix="opsight-")
        spark.sparkContext.setCheckpointDir(os.path.join(base, "checkpoints"))
    spark.conf.set(WORK_DIR_CONF, base)
    return base


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder, set under the work folder only when unset."""
    ckpt = spark.sparkContext.getCheckpointDir()
    if ckpt:
        return ckpt
    base = work_dir(spark)
    ckpt = spark.sparkContext.getCheckpointDir()
    if not ckpt:
        spark.sparkContext.setCheckpointDir(base + "/checkpoints")
        ckpt = spark.sparkContext.getCheckpointDir()
    return ckpt


def keep(df):
    """Persist a DataFrame that several later actions read (memory, spilling to disk).

    Lost blocks are recomputed from lineage; use :func:`cut_lineage` where a
    long lineage should be written out instead.
    """
    from pyspark import StorageLevel

    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    if (inside := _kept.get()) is not None:
        inside.append(kept)
    return kept


@contextmanager
def releasing() -> Iterator[None]:
    """Release at the end what :func:`keep` persisted inside the block; write the results before."""
    inside: list = []
    token = _kept.set(inside)
    try:
        yield
    finally:
        _kept.reset(token)
        for df in inside:
            df.unpersist()


def cut_lineage(df):
    """Write ``df`` to the checkpoint folder, as compressed columns, and read it back."""
    path = f"{ensure_checkpoint_dir(df.sparkSession)}/{run_id()}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_id() -> str:
    """A sortable id for one run's output folder (UTC time, then a random suffix)."""
    import datetime as _dt
    import uuid

    return _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def published(df, name: str):
    """``df`` written as a new version of the table ``name`` in the work folder, and read back."""
    path = f"{work_dir(df.sparkSession)}/published/{name}/{run_id()}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def folder_key(base_dir: str) -> str:
    """A short name for an input folder, under which its fitted state is stored."""
    place = base_dir.rstrip("/") if ":" in base_dir else os.path.abspath(base_dir)
    return hashlib.sha1(place.encode()).hexdigest()[:16]


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any storage that Spark reads."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def complete_folders(spark: SparkSession, parent: str, marker: str = "meta", before: str | None = None) -> Iterator[str]:
    """Sub-folders of ``parent`` that hold a complete ``marker``, newest first (they are named by run id).

    With ``before``, only folders whose names sort below it count.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(parent)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return
    for name in sorted((st.getPath().getName() for st in fs.listStatus(path) if st.isDirectory()), reverse=True):
        found = f"{parent.rstrip('/')}/{name}"
        if (before is None or name < before) and fs.exists(jvm.org.apache.hadoop.fs.Path(f"{found}/{marker}/_SUCCESS")):
            yield found


def latest_complete(spark: SparkSession, parent: str, marker: str = "meta", before: str | None = None) -> str | None:
    """The newest of :func:`complete_folders`, or None."""
    return next(complete_folders(spark, parent, marker, before), None)


def batch_name(batch_id: int) -> str:
    """The sortable name of a micro-batch; its attempts are folders named ``<name>-<run id>``."""
    return f"{batch_id:012d}"


def newest_attempts(spark: SparkSession, parent: str, marker: str) -> list[str]:
    """For every micro-batch under ``parent``, the folder of its newest complete attempt."""
    newest: dict[str, str] = {}
    for path in complete_folders(spark, parent, marker):
        newest.setdefault(path.rsplit("/", 1)[1].split("-")[0], path)
    return list(newest.values())


def latest_attempts(df, batch_col: str = "batch_id", attempt_col: str = "attempt"):
    """Rows of the newest attempt of each batch (a replayed batch writes a new attempt folder).

    The table of attempts is sent to the rows: dealt by batch, a large batch would fall to one task.
    """
    from pyspark.sql import functions as F

    newest = df.groupBy(batch_col).agg(F.max(attempt_col).alias("_newest"))
    return (df.join(F.broadcast(newest), batch_col).where(F.col(attempt_col) == F.col("_newest"))
            .drop("_newest"))

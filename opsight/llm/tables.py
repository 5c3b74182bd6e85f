"""Helpers shared by the corpus operators: written intermediates and bounded samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsight.session import run_id, work_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in the shared work folder, and read back.

    Several later steps then read the rows instead of computing them again, and
    a lost executor costs no more than the tasks it was running.
    """
    path = f"{work_dir(df.sparkSession)}/tables/{name}-{run_id()}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """About ``max_rows`` rows of ``df``, chosen by a hash of ``key``; all rows if there are fewer.

    The choice depends on the keys alone, so repeated runs fit on the same rows.
    """
    n = df.count()
    if n <= max_rows:
        return df
    steps = 1 << 20
    return df.where(F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(steps)) < int(steps * max_rows / n))


def fold(key: Column, folds: int = 5) -> Column:
    """Fold number of a row, from the CRC-32 of its key as text (null keys: fold 1)."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % folds, F.lit(1).cast("bigint"))

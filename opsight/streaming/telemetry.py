"""Continuous risk scoring of telemetry as it arrives.

A reading whose timestamp is below that of an earlier arrival of its server is
late: it is counted and written to its own output, not scored.  Per server, a small
state goes from one micro-batch to the next: the last six cpu values (each filled
with the value before it where null), the largest timestamp, the number of late
readings, and the ids of the latest arrivals, by which repeats are known.

A server's readings are worked through by day of arrival, side by side, and the
days' results are then chained, so no task holds all rows of a busy server.  Every
micro-batch writes its late readings and then the new states.  A batch that is
replayed after a stop starts from the same states and writes a new attempt;
readers take the newest complete one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opsight.functions.rounding import round_half_up
from opsight.functions.times import local_micros, local_time
from opsight.operators.risk import STAND_IN_ROWS, alert, risk_tier
from opsight.session import batch_name, keep, latest_complete, newest_attempts, run_id
from opsight.sources.tables import TELEMETRY_SCHEMA

STATE_SCHEMA = ("server_id string, recent array<double>, last_ts long, late long, "
                "arrived long, arrived_ids array<long>")
_DAY = 86_400_000_000
_BEFORE_ALL = -(1 << 40)


def prepared_stream(stream: DataFrame) -> DataFrame:
    """NaN -> null, stamped timestamps and microsecond keys."""
    return stream.select(
        "reading_id", "server_id",
        F.when(F.isnan("cpu_usage_pct"), None).otherwise(F.col("cpu_usage_pct")).alias("cpu_usage_pct"),
        local_micros(F.coalesce("timestamp", "received_at")).alias("ts_us"), local_micros(F.col("received_at")).alias("received_us"))


def mark_late(readings: DataFrame, states: DataFrame) -> DataFrame:
    """New readings, each once, with ``day`` of arrival and whether they are ``late``.

    ``readings`` are rows of :func:`prepared_stream`; those that ``states`` already counts are left out.
    """
    counted = states.select(F.explode("arrived_ids").alias("reading_id"))
    rows = (readings.groupBy("reading_id").agg(F.min(F.struct("received_us", "server_id", "ts_us", "cpu_usage_pct")).alias("r"))
            .join(counted, "reading_id", "left_anti")
            .select("reading_id", "r.*", F.floor(F.col("r.received_us") / _DAY).alias("day")))
    tops = rows.groupBy("server_id", "day").agg(F.max("ts_us").alias("top")).unionByName(
        states.select("server_id", F.lit(_BEFORE_ALL).cast("long").alias("day"), F.col("last_ts").alias("top")))
    days_before = Window.partitionBy("server_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    known = tops.select("server_id", "day", F.max("top").over(days_before).alias("known"))
    same_day = Window.partitionBy("server_id", "day").orderBy("received_us", "reading_id").rowsBetween(
        Window.unboundedPreceding, -1)
    top = F.greatest(F.col("known"), F.max("ts_us").over(same_day))
    return rows.join(known, ["server_id", "day"]).withColumn("late", F.coalesce(F.col("ts_us") < top, F.lit(False))).drop("known")


def next_states(marked: DataFrame, states: DataFrame) -> DataFrame:
    """The states (``STATE_SCHEMA``) after the readings of :func:`mark_late`."""
    order = Window.partitionBy("server_id", "day", "late").orderBy("received_us", "reading_id")
    filled = marked.withColumn("cpu", F.last("cpu_usage_pct", ignorenulls=True).over(
        order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    # Structs, since a list of plain values would leave out nulls.
    tail = F.collect_list(F.struct("cpu")).over(order.rowsBetween(1 - STAND_IN_ROWS, Window.currentRow))
    scored = ~F.col("late")
    days = filled.withColumn("tail", tail).groupBy("server_id", "day").agg(
        F.max_by("tail", F.when(scored, F.struct("received_us", "reading_id"))).getField("cpu").alias("recent"),
        F.max(F.when(scored, F.col("ts_us"))).alias("last_ts"), F.count_if("late").alias("late"))
    days = days.unionByName(states.select("server_id", F.lit(_BEFORE_ALL).cast("long").alias("day"), "recent", "last_ts", "late"))

    def chain(before, day):
        last = F.get(before, F.size(before) - 1)
        both = F.concat(before, F.transform(F.coalesce(day["recent"], F.array().cast("array<double>")), lambda v: F.coalesce(v, last)))
        return F.slice(both, F.greatest(F.size(both) - (STAND_IN_ROWS - 1), F.lit(1)), STAND_IN_ROWS)

    servers = days.groupBy("server_id").agg(
        F.sort_array(F.collect_list(F.struct("day", "recent"))).alias("days"), F.max("last_ts").alias("last_ts"),
        F.sum("late").alias("late"))
    arrivals = marked.groupBy("server_id", F.col("received_us").alias("arrived")).agg(F.collect_list("reading_id").alias("ids"))
    arrivals = arrivals.unionByName(states.select("server_id", "arrived", F.col("arrived_ids").alias("ids")))
    latest = (arrivals.groupBy("server_id", "arrived").agg(F.flatten(F.collect_list("ids")).alias("ids"))
              .groupBy("server_id").agg(F.max("arrived").alias("arrived"), F.max_by("ids", "arrived").alias("arrived_ids")))
    return servers.join(latest, "server_id").select(
        "server_id", F.aggregate("days", F.array().cast("array<double>"), chain).alias("recent"), "last_ts", "late",
        "arrived", "arrived_ids")


def start(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
          files_per_batch: int = 1):
    """Start (or resume) the scoring stream over Parquet files in ``source_dir``."""
    stream = (spark.readStream.schema(TELEMETRY_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
              .parquet(source_dir))

    def follow(batch: DataFrame, batch_id: int) -> None:
        before = latest_complete(spark, f"{out_dir}/batches", "states", before=batch_name(batch_id))
        if before is None and batch_id > 0:
            raise RuntimeError(f"the states of the batch before {batch_id} are missing in {out_dir}")
        states = spark.read.schema(STATE_SCHEMA).parquet(f"{before}/states") if before else spark.createDataFrame([], STATE_SCHEMA)
        marked = keep(mark_late(prepared_stream(batch), states))
        place = f"{out_dir}/batches/{batch_name(batch_id)}-{run_id()}"
        marked.where("late").select("server_id", "reading_id", F.col("ts_us").alias("last_ts")).write.parquet(f"{place}/late")
        next_states(marked, states).write.parquet(f"{place}/states")
        marked.unpersist()

    return (stream.writeStream.foreachBatch(follow).option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True).start())


def late_readings(spark: SparkSession, out_dir: str) -> DataFrame:
    """All late readings so far: ``server_id``, ``reading_id`` and timestamp in microseconds (``last_ts``)."""
    return spark.read.schema("server_id string, reading_id long, last_ts long").parquet(
        *[f"{path}/late" for path in newest_attempts(spark, f"{out_dir}/batches", "states")])


def final_scores(spark: SparkSession, out_dir: str) -> DataFrame:
    """Latest state per server: last_timestamp, score (4 places), tier, alert, late readings."""
    states = spark.read.schema(STATE_SCHEMA).parquet(f"{latest_complete(spark, f'{out_dir}/batches', 'states')}/states")
    values = F.filter("recent", lambda v: v.isNotNull())
    total = F.aggregate(values, F.lit(0.0), lambda a, b: a + b)
    raw = F.when(F.size(values) > 0, total / F.size(values) / 100.0)
    return states.where("last_ts is not null").select(
        "server_id", local_time(F.col("last_ts")).alias("last_timestamp"),
        round_half_up(raw, 4).alias("score"), risk_tier(raw).alias("risk_tier"),
        F.when(raw.isNotNull(), alert(raw)).alias("alert"), F.col("late").alias("late_readings"))

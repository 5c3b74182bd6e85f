"""Risk tiers, maintenance windows, the schedule and fleet totals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsight.functions.rounding import round_half_up
from opsight.operators.ordering import global_row_number, top_k_per_group

# Tier thresholds on the unrounded score, highest first; alerts start at MEDIUM.
CRITICAL_AT, HIGH_AT, MEDIUM_AT = 0.7, 0.5, 0.35
ALERT_AT = 0.35
# Hours after as_of at which each tier is serviced.
TIER_DELAY_HOURS = {"CRITICAL": 0, "HIGH": 4, "MEDIUM": 24, "LOW": 168}
TIERS = ("CRITICAL", "HIGH", "MEDIUM", "LOW")
HOURS_SAVED_PER_UNIT_SCORE = 8.0
SLOT_CAPACITY = 10
DEFAULT_AS_OF = dt.datetime(2024, 3, 18, 0, 0, 0)
TABULAR_WEIGHT, SEQUENCE_WEIGHT = 0.6, 0.4
MISSING_SEQUENCE_DEFAULT = 0.5
STAND_IN_ROWS = 6
SEQUENCE_MIN_READINGS = 24


def risk_tier(score: Column) -> Column:
    return (F.when(score >= CRITICAL_AT, "CRITICAL").when(score >= HIGH_AT, "HIGH")
            .when(score >= MEDIUM_AT, "MEDIUM").when(score.isNotNull(), "LOW"))


def alert(score: Column) -> Column:
    return score >= ALERT_AT


def tiered(scores: DataFrame, score_col: str = "score") -> DataFrame:
    """server_id, failure_prob (4 places), alert and tier on the unrounded score."""
    s = F.col(score_col)
    return scores.select("server_id", round_half_up(s, 4).alias("failure_prob"),
                         alert(s).alias("alert"), risk_tier(s).alias("risk_tier"))


def recent_means(clean: DataFrame, metrics: dict[str, int], rows: int = STAND_IN_ROWS) -> DataFrame:
    """Per server, mean of gap-filled metrics over its last ``rows`` readings, / 100.

    ``metrics`` maps a gauge to the minimum readings a server needs for that
    mean (fewer gives null).  Only the last readings are materialised: a
    salted two-phase top-k picks them, and the value carried into them is the
    latest non-null reading before them (or, failing that, the server's first
    non-null reading), both partial aggregates that stay parallel on hot
    servers.  Also returns ``readings`` per server.
    """
    cols = list(metrics)
    key = F.struct("timestamp", "reading_id")
    base = clean.select("server_id", "timestamp", "reading_id", *cols)
    last = top_k_per_group(base, ["server_id"], [F.col("timestamp").desc(), F.col("reading_id").desc()], rows,
                           salt_col="reading_id").drop("rank")
    stats = base.groupBy("server_id").agg(
        F.count(F.lit(1)).alias("readings"),
        *[F.min_by(F.col(c), F.when(F.col(c).isNotNull(), key)).alias(f"_first_{c}") for c in cols])
    cut = last.groupBy("server_id").agg(F.min(key).alias("_cut"))
    before = base.join(cut, "server_id").where(key < F.col("_cut"))
    carry = before.groupBy("server_id").agg(
        *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), key)).alias(f"_carry_{c}") for c in cols])
    w = Window.partitionBy("server_id").orderBy("timestamp", "reading_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    j = last.join(carry, "server_id", "left").join(stats, "server_id")
    filled = j.select("server_id", "readings", *[
        F.coalesce(F.col(c), F.last(F.col(c), ignorenulls=True).over(w), F.col(f"_carry_{c}"),
                   F.col(f"_first_{c}")).alias(c) for c in cols])
    out = filled.groupBy("server_id").agg(F.first("readings").alias("readings"),
                                          *[(F.avg(c) / 100.0).alias(c) for c in cols])
    for c, need in metrics.items():
        out = out.withColumn(c, F.when(F.col("readings") >= need, F.col(c)))
    return out


def stand_in_scores(clean: DataFrame) -> DataFrame:
    """Stand-in failure score: recent mean of gap-filled cpu / 100, servers with a score."""
    m = recent_means(clean, {"cpu_usage_pct": 1})
    return m.where(F.col("cpu_usage_pct").isNotNull()).select(
        "server_id", F.col("cpu_usage_pct").alias("score"))


def risk_blend(scores: DataFrame, tabular: str = "tabular", sequence: str = "sequence") -> DataFrame:
    """0.6 tabular + 0.4 sequence; a missing sequence takes the batch mean, else 0.5.

    The batch mean is one number, computed by a distributed aggregate and
    inlined as a literal.
    """
    mean_seq = scores.agg(F.avg(sequence)).first()[0]
    fill = F.coalesce(F.col(sequence), F.lit(mean_seq).cast("double"), F.lit(MISSING_SEQUENCE_DEFAULT))
    return scores.withColumn("blend", TABULAR_WEIGHT * F.col(tabular) + SEQUENCE_WEIGHT * fill)


def blend_without_sequence(tabular: Column) -> Column:
    return TABULAR_WEIGHT * tabular + SEQUENCE_WEIGHT * F.lit(MISSING_SEQUENCE_DEFAULT)


def maintenance_window(scores: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                       score_col: str = "score") -> DataFrame:
    s = F.col(score_col)
    tier = risk_tier(s)
    delay = F.coalesce(*[F.when(tier == t, F.lit(h)) for t, h in TIER_DELAY_HOURS.items()])
    prob = round_half_up(s, 4)
    return scores.select(
        "server_id",
        prob.alias("failure_probability"),
        tier.alias("risk_tier"),
        F.timestamp_add("HOUR", delay, F.lit(str(as_of)).cast("timestamp_ntz")).alias("scheduled_maintenance"),
        (tier == "CRITICAL").alias("alert_immediately"),
        round_half_up(prob * HOURS_SAVED_PER_UNIT_SCORE, 2).alias("estimated_downtime_prevented_h"),
    )


def maintenance_schedule(window: DataFrame, capacity: int = SLOT_CAPACITY) -> DataFrame:
    """Global rank by (rounded probability desc, server_id); slot = rank div capacity."""
    ranked = global_row_number(window, "failure_probability", ascending=False,
                               tiebreak=["server_id"], out="_rank")
    return ranked.withColumn("maintenance_slot", F.floor((F.col("_rank") - 1) / capacity).cast("long")
                             ).drop("_rank")


def top_risk_servers(schedule: DataFrame, k: int = 10) -> DataFrame:
    top = schedule.orderBy(F.col("failure_probability").desc(), F.col("server_id").asc()).limit(k)
    ranked = global_row_number(top, "failure_probability", ascending=False, tiebreak=["server_id"],
                               out="rank", n_ranges=1)
    return ranked.select(F.col("rank").cast("int").alias("rank"), "server_id", "failure_probability",
                         "risk_tier", "scheduled_maintenance", "alert_immediately",
                         "estimated_downtime_prevented_h")


def fleet_summary(schedule: DataFrame) -> DataFrame:
    return schedule.agg(
        F.count(F.lit(1)).alias("servers_evaluated"),
        *[F.count_if(F.col("risk_tier") == t).alias(t.lower()) for t in TIERS],
        round_half_up(F.coalesce(F.sum(F.col("estimated_downtime_prevented_h").cast("decimal(20,2)")),
                                 F.lit(0)).cast("double"), 1).alias("total_downtime_prevented_h"),
    )


def export_records(schedule: DataFrame) -> DataFrame:
    """One JSON object per server with the schedule's seven fields."""
    rec = F.to_json(F.struct(
        "server_id", "failure_probability", "risk_tier",
        F.date_format("scheduled_maintenance", "yyyy-MM-dd HH:mm:ss").alias("scheduled_maintenance"),
        "alert_immediately", "estimated_downtime_prevented_h", "maintenance_slot"))
    return schedule.select("server_id", rec.alias("record"))


def write_export(records: DataFrame, schedule: DataFrame, out_dir: str) -> None:
    """JSON lines of the records and the same schedule rows as Parquet (``out_dir`` must be new)."""
    records.select("record").write.text(f"{out_dir}/json")
    schedule.write.parquet(f"{out_dir}/parquet")

"""Refit of the failure model for clients whose scores have drifted, each on its own recent feedback.

All models, the global one included, are fitted side by side, one task each.  A run
writes three tables into a new folder: ``decisions`` (every client), ``models`` (tree
nodes by client and version) and ``events`` (one row per refit).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsight.operators import boosting, drift, trees
from opsight.session import cut_lineage, latest_complete, run_id

GLOBAL = ""


def feature_names(width: int) -> list[str]:
    return [f"feature_{i}" for i in range(width)]


def _rows(feedback: DataFrame, width: int, model) -> DataFrame:
    """Feedback as rows that a model can learn from or score; short vectors are filled up with nulls."""
    features = F.array(*[F.get("features", F.lit(i)) for i in range(width)])
    return feedback.select(model.alias("model"), "feedback_id", features.alias("features"), F.col("y_true").alias("label"))


def refit_drifted(feedback: DataFrame, root: str, settings: boosting.Settings = boosting.Settings(),
                  min_rows: int = drift.RETRAIN_MIN_ROWS, buffer_rows: int = drift.BUFFER_ROWS) -> str:
    """Decide per client, refit where it is due, and write decisions, models and events; returns their folder.

    A client gets its own model when its scores drifted and its buffer holds
    ``min_rows`` rows and both outcomes.  Its version is one above that of its
    newest stored model under ``root``.  Clients don't influence each other's models.
    """
    spark = feedback.sparkSession
    feedback = cut_lineage(feedback)
    width = feedback.agg(F.max(F.size("features"))).first()[0] or 1
    events = cut_lineage(drift.drift_events(drift.correctness(feedback)))
    decisions = cut_lineage(drift.retrain_decision(feedback, events, min_rows, buffer_rows))
    buffers = drift.client_buffer(feedback, buffer_rows).join(decisions.where("retrain").select("client_id"), "client_id")
    buffers = cut_lineage(_rows(buffers, width, F.col("client_id")))
    due = buffers.groupBy("model").agg(F.count_distinct("label").alias("labels"), F.count(F.lit(1)).alias("buffer_rows")).where("labels > 1")

    versions = due.select("model", "buffer_rows", F.lit(1).alias("version"))
    if (before := latest_complete(spark, root, "models")) is not None:
        old = spark.read.parquet(f"{before}/models").groupBy("model").agg(F.max("version").alias("old"))
        versions = versions.drop("version").join(old, "model", "left").withColumn("version", F.coalesce(F.col("old") + 1, F.lit(1))).drop("old")
    versions = cut_lineage(versions)

    everyone = boosting.training_rows(_rows(feedback, width, F.lit(GLOBAL)), "feedback_id")
    rows = everyone.unionByName(buffers.join(versions.select("model"), "model"))
    models = boosting.fit_models(rows, feature_names(width), "feedback_id", settings)
    out = f"{root}/{run_id()}"
    decisions.write.parquet(f"{out}/decisions")
    last = events.groupBy("client_id").agg(F.count(F.lit(1)).alias("drift_signals"), F.max("received_at").alias("last_drift_at"))
    versions.withColumnRenamed("model", "client_id").join(last, "client_id").select(
        "client_id", F.col("version").alias("model_version"), "drift_signals", "last_drift_at", "buffer_rows").write.parquet(f"{out}/events")
    # Written last: a folder with models is complete.
    models.join(versions.select("model", "version"), "model", "left").withColumn(
        "version", F.coalesce("version", F.lit(0))).write.parquet(f"{out}/models")
    return out


def score_buffers(feedback: DataFrame, run: str, buffer_rows: int = drift.BUFFER_ROWS) -> DataFrame:
    """Each client's buffered feedback scored again, by the global model and by the client's own one if it has any."""
    spark: SparkSession = feedback.sparkSession
    models = spark.read.parquet(f"{run}/models")
    width = feedback.agg(F.max(F.size("features"))).first()[0] or 1
    names = feature_names(width)
    buffers = cut_lineage(drift.client_buffer(feedback, buffer_rows))
    wide = _rows(buffers, width, F.col("client_id")).select(
        "feedback_id", F.col("model").alias("client_id"), *[F.col("features")[i].alias(n) for i, n in enumerate(names)])
    known = wide.select("feedback_id", "client_id", trees.tree_probability(models.where(F.col("model") == GLOBAL)).alias("global_prob"))
    own = models.where(F.col("model") != GLOBAL)
    again = boosting.score_groups(_rows(buffers, width, F.col("client_id")), own, names, "feedback_id", "feedback_id long, prob double")
    version = own.groupBy(F.col("model").alias("client_id")).agg(F.max("version").alias("model_version"))
    return known.join(version, "client_id", "left").join(again, "feedback_id", "left").select(
        "feedback_id", "client_id", F.coalesce("model_version", F.lit(0)).alias("model_version"), "global_prob",
        F.coalesce("prob", "global_prob").alias("prob"))

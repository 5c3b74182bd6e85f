"""Jobs over feedback on past failure scores: quality metrics and drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from opsight.functions.times import local_micros
from opsight.operators import drift, evaluation
from opsight.plans import refit
from opsight.session import folder_key, run_id, work_dir
from opsight.sources.tables import read_table


def load_feedback(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feedback with repeated deliveries removed (rows equal in feedback_id are copies)."""
    return read_table(spark, base_dir, "feedback").dropDuplicates(["feedback_id"])


def threshold_metrics(spark: SparkSession, base_dir: str, threshold: float = evaluation.ALERT_THRESHOLD
                      ) -> DataFrame:
    return evaluation.confusion(load_feedback(spark, base_dir), "y_pred_prob", "y_true", threshold)


def _counts(spark, base_dir, group_cols=()):
    return evaluation.score_counts(load_feedback(spark, base_dir), "y_pred_prob", "y_true", group_cols)


def roc_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    return evaluation.roc_auc_from_counts(_counts(spark, base_dir))


def pr_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    pts = evaluation.pr_points(_counts(spark, base_dir))
    return pts.select("threshold", "predicted_positive", "tp", "precision", "recall")


def pr_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    return evaluation.pr_auc_from_points(evaluation.pr_points(_counts(spark, base_dir)))


def score_quality_by_client(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per client and 'ALL': rows, positives, F1 at 0.35, ROC and PR areas.

    The 'ALL' curves come from summing the per-(client, score) counts, so the
    raw feedback is scanned once and never duplicated.
    """
    fb = load_feedback(spark, base_dir)
    per = evaluation.score_counts(fb, "y_pred_prob", "y_true", ["client_id"])
    total = per.groupBy("score").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg")).select(
        F.lit("ALL").alias("client_id"), "score", "pos", "neg")
    counts = per.unionByName(total)
    g = ["client_id"]
    roc = evaluation.roc_auc_from_counts(counts, g)
    pra = evaluation.pr_auc_from_points(evaluation.pr_points(counts, g), g)
    conf = evaluation.confusion(fb, "y_pred_prob", "y_true", group_cols=g)
    conf_all = evaluation.confusion(fb, "y_pred_prob", "y_true").select(F.lit("ALL").alias("client_id"), "*")
    f1 = conf.unionByName(conf_all).select("client_id", "f1")
    return (roc.join(pra, g).join(f1, g)
            .select("client_id", (F.col("positives") + F.col("negatives")).alias("rows"), "positives",
                    "f1", "roc_auc", "pr_auc"))


def drift_signal(spark: SparkSession, base_dir: str) -> DataFrame:
    return drift.correctness(load_feedback(spark, base_dir)).select("feedback_id", "client_id", "received_at",
                                                                     "correct")


def client_buffer(spark: SparkSession, base_dir: str) -> DataFrame:
    return drift.client_buffer(load_feedback(spark, base_dir)).select(
        "feedback_id", "client_id", "received_at", "y_true", "y_pred_prob", "features")


def drift_detect(spark: SparkSession, base_dir: str) -> DataFrame:
    return drift.drift_events(drift_signal(spark, base_dir))


def _refit(feedback: DataFrame, base_dir: str) -> str:
    spark = feedback.sparkSession
    return refit.refit_drifted(feedback, f"{work_dir(spark)}/client_models/{folder_key(base_dir)}/{run_id()}")


def drift_retrain(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per client, whether its model is due for a refit; the refitted models, their versions and events are written."""
    return spark.read.parquet(f"{_refit(load_feedback(spark, base_dir), base_dir)}/decisions")


def client_model_refit(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clients' recent feedback, scored by the global model and by each drifted client's own new one."""
    feedback = load_feedback(spark, base_dir)
    return refit.score_buffers(feedback, _refit(feedback, base_dir))


def outage_warnings(spark: SparkSession, base_dir: str, hours: int = 6, merge_minutes: int = 30,
                    threshold: float = evaluation.ALERT_THRESHOLD) -> DataFrame:
    """Per outage, whether a score of the last ``hours`` warned of it and how early.

    Reports of one server at most ``merge_minutes`` apart are one outage.
    """
    reports = read_table(spark, base_dir, "failures").dropDuplicates(["failure_id"]).select("server_id", "failed_at")
    order = Window.partitionBy("server_id").orderBy("failed_at")
    gap = local_micros(F.col("failed_at"), F.lag("failed_at").over(order))
    runs = reports.withColumn("new", F.coalesce((gap > merge_minutes * 60_000_000).cast("int"), F.lit(0)))
    outages = (runs.withColumn("run", F.sum("new").over(order)).groupBy("server_id", "run")
               .agg(F.min("failed_at").alias("outage_at"), F.count(F.lit(1)).alias("reports")).drop("run"))
    scores = load_feedback(spark, base_dir).select(F.col("server_id").alias("server"), "scored_at", "y_pred_prob")
    near = ((F.col("server_id") == F.col("server")) & (F.col("scored_at") <= F.col("outage_at"))
            & (F.col("scored_at") >= F.timestamp_add("HOUR", F.lit(-hours), F.col("outage_at"))))
    warning = F.min(F.when(F.col("y_pred_prob") >= threshold, F.col("scored_at")))
    found = outages.join(scores, near, "left").groupBy("server_id", "outage_at", "reports").agg(
        F.count("scored_at").alias("scores"), F.max("y_pred_prob").alias("max_prob"), warning.alias("first"))
    return found.select("server_id", "outage_at", "reports", "scores", "max_prob", F.col("first").isNotNull().alias("warned"),
                        (F.timestamp_diff("MICROSECOND", F.col("first"), F.col("outage_at")) / 3.6e9).alias("lead_hours"))

"""Server failure risk: fit cleaning state, features and models; score; schedule.

Fitting: missing-rate gate -> gap fill -> neighbour fill (donors: the training
table) -> 131 features -> isolation-forest score (132nd feature) -> boosted
trees; and scaled 24-reading windows -> sequence MLP.  All fitted state is
tables, small statistics and MLlib models, saved under one folder so a fresh
session scores identically.

Scoring keeps only what the latest reading per server needs: gap fill runs on
full history, then the last 25 readings of each server get neighbour fill and
window features, and the latest one is scored.
"""

from __future__ import annotations

import datetime as dt
import json
import time
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsight.operators import anomaly, boosting, cleaning, features, impute, models, risk, trees
from opsight.operators import sequence as seq
from opsight.session import cut_lineage, folder_key, keep, latest_complete, run_id, work_dir
from opsight.sources.tables import GAUGES, MEASURES

MODEL_FEATURES = features.feature_names() + ["anomaly_score"]
Z_COLS = [f"{g}_z" for g in GAUGES]
HISTORY_ROWS = features.MAX_LOOKBACK + 1


def measures_table(clean: DataFrame, keep_positions: bool = False) -> DataFrame:
    """Gap-filled gauges plus counts, history and age as DOUBLE, with the columns features need."""
    return features.gap_fill(clean.select(
        "reading_id", "server_id", "timestamp", "client_id", "last_maintenance_date",
        *[F.col(m).cast("double").alias(m) for m in MEASURES]), keep_positions=keep_positions)


def feature_table(imputed: DataFrame, restart_cutoff: float | None, also: str) -> DataFrame:
    """The features of every reading, with the column ``also``: a later join would move all features."""
    return features.feature_matrix(imputed, restart_cutoff, keep=["reading_id", "server_id", "timestamp", also])


def windows_table(filled_positioned: DataFrame, scaler: dict) -> DataFrame:
    z = cleaning.standardize(filled_positioned, scaler)
    return cleaning.sequence_windows(z, Z_COLS)


def held_out(server_id) -> F.Column:
    """Servers whose numeric id is divisible by 5 are held out for evaluation."""
    return F.regexp_extract(server_id, r"(\d+)", 1).cast("long") % 5 == 0


@dataclass
class FailureModel:
    restart_cutoff: float | None
    scaler: dict
    donors: DataFrame
    dictionary: DataFrame
    forest: anomaly.IsolationForestModel
    trees: DataFrame
    mlp: object | None = None
    info: dict = field(default_factory=dict)

    def save(self, spark: SparkSession, path: str) -> None:
        self.donors.write.parquet(f"{path}/donors")
        self.dictionary.write.parquet(f"{path}/dictionary")
        self.forest.save(spark, f"{path}/forest")
        self.trees.write.parquet(f"{path}/trees")
        if self.mlp is not None:
            self.mlp.write().save(f"{path}/mlp")
        meta = {"restart_cutoff": self.restart_cutoff, "scaler": self.scaler, "has_mlp": self.mlp is not None,
                "info": self.info}
        spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.text(
            f"{path}/meta")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FailureModel":
        from pyspark.ml.classification import MultilayerPerceptronClassificationModel

        meta = json.loads(spark.read.text(f"{path}/meta").first()[0])
        mlp = MultilayerPerceptronClassificationModel.load(f"{path}/mlp") if meta["has_mlp"] else None
        return cls(meta["restart_cutoff"], {k: tuple(v) for k, v in meta["scaler"].items()},
                   spark.read.parquet(f"{path}/donors"), spark.read.parquet(f"{path}/dictionary"),
                   anomaly.IsolationForestModel.load(spark, f"{path}/forest"),
                   spark.read.parquet(f"{path}/trees"), mlp, meta.get("info", {}))

    def importances(self) -> DataFrame:
        return boosting.importances(self.trees, MODEL_FEATURES)

    def tabular(self, rows: DataFrame, out: str = "prob") -> DataFrame:
        """``rows`` of the feature table with the trees' failure probability."""
        return rows.withColumn(out, trees.tree_probability(self.trees))


def training_tables(clean: DataFrame, failures: DataFrame, enforce_gate: bool = True):
    """Measures before and after neighbour fill, restart cut-off, labelled features and labels of the whole input."""
    if enforce_gate:
        cleaning.enforce_missing_rate(cleaning.missing_rate_report(clean))
    meas = keep(measures_table(clean, keep_positions=True))
    labels = cleaning.failure_labels(meas, failures).select("reading_id", "label")
    imputed = cut_lineage(impute.knn_fill(meas.drop(seq.POS, seq.CHUNK), MEASURES).join(labels, "reading_id"))
    cutoff = features.percentile_cutoff(imputed, "app_restart_count_1h")
    fm = cut_lineage(feature_table(imputed, cutoff, "label"))
    return meas, imputed, cutoff, fm, labels


def fit_trees(scored: DataFrame, settings: boosting.Settings = boosting.Settings()) -> DataFrame:
    """Boosted trees on a bounded sample of the labelled feature rows."""
    rows = scored.select(F.lit("failure").alias("model"), "reading_id", "label",
                         F.array(*[F.col(c).cast("double") for c in MODEL_FEATURES]).alias("features"))
    return cut_lineage(boosting.fit_models(boosting.training_rows(rows, "reading_id"), MODEL_FEATURES, "reading_id", settings))


def fit(clean: DataFrame, failures: DataFrame, train_filter=None, with_sequence: bool = True,
        settings: boosting.Settings = boosting.Settings()) -> tuple[FailureModel, DataFrame]:
    """Fit all failure-model state; returns (model, labelled 132-feature table).

    The state depends on nothing but the given rows, so a model as of some time is
    fitted by passing the readings and failures before it.
    """
    t0 = time.time()
    meas, imputed, cutoff, fm, labels = training_tables(clean, failures)
    forest = anomaly.fit(fm, features.feature_names())
    scored = cut_lineage(anomaly.score(fm, forest, features.feature_names()))
    boosted = fit_trees(scored if train_filter is None else scored.where(train_filter), settings)
    scaler = cleaning.global_scaler(meas.where(train_filter) if train_filter is not None else meas)
    mlp = None
    if with_sequence:
        label = F.col("label") if train_filter is None else F.when(train_filter, F.col("label"))
        rows = cleaning.standardize(meas.join(labels, "reading_id"), scaler).withColumn("label", label)
        mlp = models.fit_sequence_classifier(rows, Z_COLS, cleaning.WINDOW_ROWS)
    donors = meas.select("reading_id", "client_id", *MEASURES)  # not filled from neighbours: only measured values donate
    model = FailureModel(cutoff, scaler, donors, cleaning.category_dictionary(clean), forest, boosted, mlp,
                         {"fit_seconds": round(time.time() - t0, 3)})
    return model, scored


def _scored(recent: DataFrame, wanted: DataFrame, model: FailureModel) -> DataFrame:
    """Blend of both models for the ``wanted`` readings; ``recent`` holds them and the readings they look back on."""
    recent = cut_lineage(recent.join(wanted.withColumn("wanted", F.lit(True)), "reading_id", "left"))
    imputed = impute.knn_fill(recent.drop(seq.POS, seq.CHUNK), MEASURES, donors=model.donors)
    rows = feature_table(imputed, model.restart_cutoff, "wanted").where("wanted")
    tab = model.tabular(anomaly.score(rows, model.forest, features.feature_names()), "tabular").select(
        "server_id", "reading_id", "tabular")
    if model.mlp is not None:
        win = windows_table(recent, model.scaler).where("wanted")
        sq = models.predict_sequence(model.mlp, win.select("reading_id", "window"), out="sequence").select(
            "reading_id", "sequence")
        tab = tab.join(sq, "reading_id", "left")
    else:
        tab = tab.withColumn("sequence", F.lit(None).cast("double"))
    return risk.risk_blend(tab, "tabular", "sequence").withColumnRenamed("blend", "score")


def score_latest(clean: DataFrame, model: FailureModel) -> DataFrame:
    """server_id, reading_id, tabular, sequence and score (unrounded blend) of every server's latest reading."""
    recent = cut_lineage(seq.last_rows_per_key(measures_table(clean, keep_positions=True), HISTORY_ROWS))
    return _scored(recent, recent.groupBy("server_id").agg(F.max_by("reading_id", seq.POS).alias("reading_id"))
                   .select("reading_id"), model)


def score_since(clean: DataFrame, model: FailureModel, start: dt.datetime) -> DataFrame:
    """As :func:`score_latest`, but for every reading from ``start`` on."""
    table = cut_lineage(measures_table(clean, keep_positions=True))
    return _scored(table, table.where(F.col("timestamp") >= F.lit(start).cast("timestamp_ntz")).select("reading_id"), model)


def backtest(clean: DataFrame, failures: DataFrame, cut: dt.datetime, labels: DataFrame,
             settings: boosting.Settings = boosting.Settings()) -> DataFrame:
    """Fit on what was known before ``cut``; per risk tier, the readings since then and how many were followed by a failure.

    ``labels`` has the true ``label`` of every reading by ``reading_id``.
    """
    known = F.lit(cut).cast("timestamp_ntz")
    model, _ = fit(clean.where(F.col("timestamp") < known), failures.where(F.col("failed_at") < known), settings=settings)
    scores = score_since(clean, model, cut).select("reading_id", risk.risk_tier(F.col("score")).alias("risk_tier"))
    found = scores.join(labels, "reading_id").groupBy("risk_tier").agg(
        F.count(F.lit(1)).alias("readings"), F.count_if(F.col("label") == 1).alias("failing"))
    tiers = clean.sparkSession.createDataFrame([(t,) for t in risk.TIERS], "risk_tier string")
    count = {c: F.coalesce(c, F.lit(0)).alias(c) for c in ("readings", "failing")}
    return tiers.join(found, "risk_tier", "left").select(
        "risk_tier", *count.values(), F.try_divide("failing", "readings").alias("failure_rate"))


def predictions(scores: DataFrame) -> DataFrame:
    """server_id, failure_prob (4 places), alert, risk_tier from the unrounded blend."""
    return risk.tiered(scores, "score")


def model_root(spark: SparkSession, base_dir: str) -> str:
    """Folder of this input folder's model versions (one sub-folder per fit, named by run id)."""
    return f"{work_dir(spark)}/failure_model/{folder_key(base_dir)}"


def new_model_path(spark: SparkSession, base_dir: str) -> str:
    return f"{model_root(spark, base_dir)}/{run_id()}"


def stored_path(spark: SparkSession, base_dir: str) -> str | None:
    """The newest complete stored model, or None."""
    return latest_complete(spark, model_root(spark, base_dir))


def load_or_fit(spark: SparkSession, base_dir: str, clean: DataFrame, failures: DataFrame) -> FailureModel:
    """The newest stored model for this input folder, fitted and stored when absent."""
    path = stored_path(spark, base_dir)
    if path is not None:
        return FailureModel.load(spark, path)
    model, _ = fit(clean, failures)
    path = new_model_path(spark, base_dir)
    model.save(spark, path)
    return FailureModel.load(spark, path)

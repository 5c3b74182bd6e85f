"""Failure-model jobs: cleaning for fitting, anomaly score, classifiers, scoring, planning."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opsight.jobs.telemetry import load_clean, load_failures, scaled_readings
from opsight.functions.rounding import round_half_up
from opsight.operators import anomaly, cleaning, features, impute, models, risk, sequence, trees
from opsight.plans import failure as fp
from opsight.session import cut_lineage, published, run_id, work_dir
from opsight.sources.tables import MEASURES, read_table


def telemetry_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gate, gap fill, neighbour fill (this table as donors) and category codes.

    Donors, column means and the dictionary are written for scoring later readings.
    """
    clean = load_clean(spark, base_dir)
    cleaning.enforce_missing_rate(cleaning.missing_rate_report(clean))
    donors = published(fp.measures_table(clean), "fill_donors")
    published(donors.agg(*[F.avg(m).alias(m) for m in MEASURES]), "fill_means")
    dictionary = published(cleaning.category_dictionary(clean), "category_dictionary")
    codes = {"datacenter_region": "region_code", "server_type": "type_code", "os_version": "os_code"}
    cats = cleaning.encode(clean.select("reading_id", *codes), dictionary, codes).select("reading_id", *codes.values())
    return impute.knn_fill(donors, MEASURES).join(cats, "reading_id").select(
        "reading_id", "server_id", "timestamp", *MEASURES, *codes.values())


def anomaly_score(spark: SparkSession, base_dir: str) -> DataFrame:
    clean = load_clean(spark, base_dir)
    _, _, _, fm, _ = fp.training_tables(clean, load_failures(spark, base_dir))
    forest = anomaly.fit(fm, features.feature_names())
    return anomaly.score(fm, forest, features.feature_names()).select("reading_id", "anomaly_score")


def failure_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train on servers not held out; P(failure within 6 h) for held-out readings."""
    clean = load_clean(spark, base_dir)
    model, scored = fp.fit(clean, load_failures(spark, base_dir), train_filter=~fp.held_out(F.col("server_id")),
                           with_sequence=False)
    test = scored.where(fp.held_out(F.col("server_id")))
    return model.tabular(test).select("reading_id", "prob")


def feature_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    clean = load_clean(spark, base_dir)
    model, _ = fp.fit(clean, load_failures(spark, base_dir), with_sequence=False)
    imp = model.importances()
    w = Window.orderBy(F.col("importance").desc(), F.col("feature").asc())
    return imp.withColumn("rank", F.row_number().over(w).cast("int"))


def sequence_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failure probability of held-out servers' readings from the scaled readings before them."""
    rows = cut_lineage(scaled_readings(spark, base_dir))
    held_out = fp.held_out(F.col("server_id"))
    mlp = models.fit_sequence_classifier(rows.where(~held_out), fp.Z_COLS, cleaning.WINDOW_ROWS)
    return models.predict_sequence(mlp, cleaning.sequence_windows(rows.where(held_out), fp.Z_COLS)).select("reading_id", "seq_prob")


def failure_model_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit and store all failure-model state; one row per model feature with its importance."""
    clean = load_clean(spark, base_dir)
    model, _ = fp.fit(clean, load_failures(spark, base_dir))
    model.save(spark, fp.new_model_path(spark, base_dir))
    return model.importances()


def _model(spark: SparkSession, base_dir: str) -> fp.FailureModel:
    return fp.load_or_fit(spark, base_dir, load_clean(spark, base_dir), load_failures(spark, base_dir))


def failure_risk_scoring(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest-reading risk per server with the stored model (fitted when none is stored)."""
    preds = fp.predictions(fp.score_latest(load_clean(spark, base_dir), _model(spark, base_dir)))
    out = f"{work_dir(spark)}/predictions/{fp.model_root(spark, base_dir)[-16:]}/{run_id()}"
    preds.write.parquet(out)
    return spark.read.parquet(out)


def failure_predict_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Risk of every server's latest reading by the stored tree model ``failure_trees``; writes the predictions.

    Nothing is fitted.  Features look back 24 readings at most, so only the last
    readings of a server get them.
    """
    clean = load_clean(spark, base_dir)
    cutoff = features.percentile_cutoff(clean, "app_restart_count_1h")
    recent = sequence.last_rows_per_key(features.gap_fill(clean, keep_positions=True), fp.HISTORY_ROWS)
    rows = features.feature_matrix(recent, cutoff, keep=["server_id", "reading_id", sequence.POS])
    latest = rows.groupBy("server_id").agg(F.max_by(F.struct(*rows.columns[1:]), sequence.POS).alias("row"))
    prob = trees.tree_probability(read_table(spark, base_dir, "failure_trees"))
    scored = latest.select("server_id", "row.*").select("server_id", "reading_id", prob.alias("prob"))
    blend = risk.blend_without_sequence(F.col("prob"))
    out = f"{work_dir(spark)}/latest_predictions/{run_id()}"
    scored.select("*", round_half_up(blend, 4).alias("failure_prob"), risk.alert(blend).alias("alert"),
                  risk.risk_tier(blend).alias("risk_tier")).write.parquet(out)
    return spark.read.parquet(out)


def failure_backtest(spark: SparkSession, base_dir: str, cut: dt.datetime = dt.datetime(2024, 3, 11)) -> DataFrame:
    """Failures per risk tier since ``cut``, by a model fitted on what was known before."""
    clean, failures = load_clean(spark, base_dir), load_failures(spark, base_dir)
    return fp.backtest(clean, failures, cut, cleaning.failure_labels(clean, failures).select("reading_id", "label"))


def maintenance_planning(spark: SparkSession, base_dir: str, as_of: dt.datetime = risk.DEFAULT_AS_OF,
                         out_dir: str | None = None) -> DataFrame:
    """Score, tier, schedule in slots of ten; write schedule, fleet summary and JSON export."""
    scores = fp.score_latest(load_clean(spark, base_dir), _model(spark, base_dir))
    schedule = risk.maintenance_schedule(risk.maintenance_window(scores, as_of, "score"))
    out = f"{out_dir or work_dir(spark) + '/planning/' + fp.model_root(spark, base_dir)[-16:]}/{run_id()}"
    schedule.write.parquet(f"{out}/schedule")
    written = spark.read.parquet(f"{out}/schedule")
    risk.fleet_summary(written).write.parquet(f"{out}/fleet_summary")
    risk.write_export(risk.export_records(written), written, f"{out}/export")
    return written


def model_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores with in-memory state and after a save and reload; they must be equal."""
    clean = load_clean(spark, base_dir)
    path = fp.stored_path(spark, base_dir)
    if path is not None:
        in_memory = fp.FailureModel.load(spark, path)
    else:
        in_memory, _ = fp.fit(clean, load_failures(spark, base_dir))
    path = fp.new_model_path(spark, base_dir)
    in_memory.save(spark, path)
    reloaded = fp.FailureModel.load(spark, path)
    a = fp.predictions(fp.score_latest(clean, in_memory)).select("server_id", F.col("failure_prob").alias("prob_in_memory"))
    b = fp.predictions(fp.score_latest(clean, reloaded)).select("server_id", F.col("failure_prob").alias("prob_reloaded"))
    return a.join(b, "server_id")

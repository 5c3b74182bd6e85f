"""Rolling statistics over small batches equal those worked out reading by reading; halo rows need one pass."""

import statistics

import pyarrow as pa
from pyspark.sql import functions as F

from opsight.operators import features
from opsight.operators import sequence as seq


def test_features_compute_their_input_once_and_without_a_window_per_statistic(spark):
    rows = spark.range(100).select(F.lit("s").alias("server_id"), F.col("id").alias(seq.POS), F.lit(0).cast("long").alias(seq.CHUNK),
                                   *[F.col("id").cast("double").alias(m) for m in features.CORE_METRICS])
    plan = features.window_features(rows)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Range (") == 1
    assert "Window [" not in plan

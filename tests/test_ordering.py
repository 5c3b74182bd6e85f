"""Global ranks, running sums and top-k equal their single-machine statements."""

import random

from pyspark.sql import functions as F

from opsight.operators.ordering import _in_ranges, global_row_number, running_sums, top_k_per_group


def _data(spark, n=500, seed=3):
    rnd = random.Random(seed)
    rows = [(i, rnd.choice([None, rnd.randint(0, 40) / 4.0]), f"g{rnd.randint(0, 4)}", rnd.randint(1, 9))
            for i in range(n)]
    return rows, spark.createDataFrame(rows, "id long, score double, grp string, v long")


def test_global_row_number_desc(spark):
    rows, df = _data(spark)
    got = {r["id"]: r["rn"] for r in global_row_number(df, "score", ascending=False, tiebreak=["id"], out="rn",
                                                       n_ranges=8).collect()}
    exp_order = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))
    assert got == {r[0]: i + 1 for i, r in enumerate(exp_order)}


def test_tied_keys_spread_over_ranges(spark):
    tied = spark.range(4_000).select("id", F.lit(1.5).alias("score"))
    ranked = global_row_number(tied, "score", tiebreak=["id"], out="rn", n_ranges=4)
    assert ranked.where("rn != id + 1").isEmpty() and ranked.count() == 4_000
    sizes = [r["count"] for r in _in_ranges(tied, [F.col("score"), F.col("id")], 4).groupBy("_rng").count().collect()]
    assert len(sizes) == 4 and max(sizes) < 2_000


def test_running_sums_grouped(spark):
    rows, df = _data(spark)
    sums = df.where(F.col("score").isNotNull()).groupBy("grp", "score").agg(F.sum("v").alias("v"))
    got = {(r["grp"], r["score"]): r["cum_v"] for r in running_sums(sums, "score", ["v"], group_cols=["grp"],
                                                                    n_ranges=6).collect()}
    exp = {}
    for g in {r[2] for r in rows}:
        acc = 0
        per = {}
        for r in rows:
            if r[2] == g and r[1] is not None:
                per[r[1]] = per.get(r[1], 0) + r[3]
        for s in sorted(per):
            acc += per[s]
            exp[(g, s)] = acc
    assert got == exp


def test_top_k_per_group_salted(spark):
    rows, df = _data(spark)
    got = top_k_per_group(df.where(F.col("score").isNotNull()), ["grp"], [F.col("score").desc(), F.col("id")], 3,
                          salt_col="id", salts=5).collect()
    by = {}
    for r in rows:
        if r[1] is not None:
            by.setdefault(r[2], []).append(r)
    exp = {(g, i + 1): r[0] for g, rs in by.items()
           for i, r in enumerate(sorted(rs, key=lambda r: (-r[1], r[0]))[:3])}
    assert {(r["grp"], r["rank"]): r["id"] for r in got} == exp

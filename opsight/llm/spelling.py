"""Spelling variants: frequent words that differ by one letter from a far more frequent one.

A word's letters form a multiset, seen as a binary vector with one place per
letter and repetition.  One edit changes at most two places.  The letters are
dealt into parts, and every choice of all but two parts is a signature: words one
edit apart agree in at least one of them.  An equi-join on signatures brings the
candidates together, and the edit distance confirms them.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsight.llm.tables import written

LETTERS = r"[A-Za-zÀ-ÿ]+"
PARTS = 8
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def word_counts(docs: DataFrame, least_length: int = 5, least_count: int = 3) -> DataFrame:
    """``word`` and its number of occurrences ``n``: runs of letters, A to Z in lower case."""
    words = F.regexp_extract_all(F.translate("text", _UPPER, _LOWER), F.lit(LETTERS), F.lit(0))
    return (docs.select(F.explode(words).alias("word")).where(F.char_length("word") >= least_length)
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_count))


def signatures(words: DataFrame, parts: int = PARTS) -> DataFrame:
    """``word`` and ``signature``: hashes of its letter multiset without any two of its ``parts``."""
    letters = F.array_sort(F.regexp_extract_all("word", F.lit("(?s)."), F.lit(0)))
    dealt = words.select("word", letters.alias("letters")).select("word", *[
        F.expr(f"array_join(filter(letters, c -> ascii(c) % {parts} = {p}), '') AS part_{p}") for p in range(parts)])
    return dealt.select("word", F.explode(F.array(*[
        F.xxhash64(F.lit(i), *[f"part_{p}" for p in range(parts) if p not in left_out])
        for i, left_out in enumerate(combinations(range(parts), 2))])).alias("signature"))


def near_words(words: DataFrame) -> DataFrame:
    """All pairs ``word``, ``other``, in both directions, that one inserted, deleted or replaced letter turns into each other."""
    signed = written(signatures(words), "signatures")
    pairs = signed.alias("a").join(
        signed.withColumnRenamed("word", "other").alias("b"),
        (F.col("a.signature") == F.col("b.signature")) & (F.col("word") < F.col("other"))
        & (F.abs(F.char_length("word") - F.char_length("other")) <= 1)
        & (F.levenshtein("word", "other", 1) == 1)).select("word", "other").distinct()
    pairs = written(pairs, "near-words")
    return pairs.unionByName(pairs.select(F.col("other").alias("word"), F.col("word").alias("other")))


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of its chain of ``form``s.

    Every round follows chains twice as far.  Forms must not run in circles.
    """
    found = forms.select("word", F.col("form").alias("root"))
    while True:
        hop = found.select(F.col("word").alias("root"), F.col("root").alias("next"))
        found = written(found.join(hop, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if found.where("moved").isEmpty():
            return found.select("word", "root")


def group_spellings(docs: DataFrame, least_length: int = 5, least_count: int = 3, ratio: int = 2) -> DataFrame:
    """``word``, ``n``, ``n_near``, ``form``, ``form_n`` and ``root`` of every frequent word of ``docs``.

    ``n_near`` counts the words one edit away.  The most frequent of them (ties:
    first in code-point order) is the word's ``form`` if it occurs at least
    ``ratio`` times as often; else ``form`` and ``form_n`` are null.  ``root`` is
    the form at the end of the chain, or the word itself.  ``ratio`` must be above
    1.  Null and empty texts hold no words.
    """
    words = written(word_counts(docs, least_length, least_count), "words")
    others = words.select(F.col("word").alias("other"), F.col("n").alias("other_n"))
    best = near_words(words).join(others, "other").groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("order"), "other")).alias("best"))
    best = written(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(-F.col("best.order") >= ratio * F.col("n"), F.struct(F.col("best.other").alias("form"), (-F.col("best.order")).alias("form_n"))).alias("to")), "forms")
    roots = last_forms(best.where("to IS NOT NULL").select("word", "to.form"))
    return best.join(roots, "word", "left").select(
        "word", "n", "n_near", "to.form", "to.form_n", F.coalesce("root", "word").alias("root"))

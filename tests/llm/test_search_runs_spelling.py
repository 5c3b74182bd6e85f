"""Vector search, word runs and spelling variants against brute force on small made-up rows."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from opsight.llm import repetition, spelling, vector_search

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def best_by_hand(rows, queries, k):
    vectors = {i: v for i, v in rows if i is not None and v is not None}
    out = []
    for q in queries:
        scores = sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q)
        out += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores[:k])]
    return sorted(out)


def test_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "CANDIDATE_BLOCK", 40)
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 7)
    rng = np.random.default_rng(5)
    rows = [(i, rng.integers(-9, 9, 12).tolist()) for i in range(150)]
    rows += [(200 + i, [3] * 12) for i in range(40)] + [(300, [1, 2]), (301, []), (302, [0] * 12)]
    found = spark.createDataFrame([*rows, (None, [1] * 12), (400, None)], "vec_id long, vector array<long>")
    got = vector_search.nearest(found, found.where("vec_id % 10 = 0"), 4)
    assert sorted(map(tuple, got.collect())) == best_by_hand(rows, [i for i, _ in rows if i % 10 == 0], 4)


def test_search_with_few_or_no_rows(spark):
    one = spark.createDataFrame([(1, [2, 3]), (2, [-1, 5])], "vec_id long, vector array<long>")
    assert [tuple(r) for r in vector_search.nearest(one, one.where("vec_id = 1")).collect()] == [(1, 1, 2, 13)]
    assert vector_search.nearest(one.limit(0), one).isEmpty() and vector_search.nearest(one, one.limit(0)).isEmpty()


def test_quantised_vectors_leave_out_odd_components(spark):
    rows = [(1, [0.5, -0.001]), (2, [None, 1.0]), (3, [float("nan")]), (4, [float("inf")]), (5, None), (6, [])]
    got = spark.createDataFrame(rows, "vec_id long, v array<float>").select("vec_id", vector_search.quantised(F.col("v")).alias("q"))
    assert {r["vec_id"]: r["q"] for r in got.collect()} == {1: [128, -1], 2: None, 3: None, 4: None, 5: None, 6: []}


def test_bounds_never_fall_below_the_inner_product():
    rng = np.random.default_rng(3)
    a, b = rng.integers(-50, 50, (30, 16)), rng.integers(-50, 50, (40, 16))
    for left, right in zip(vector_search.segment_levels(a), vector_search.segment_levels(b)):
        assert (left @ right.T >= a @ b.T - 1e-6).all()


def runs_by_hand(words, least):
    n, out = len(words), []
    for p in range(1, n // 2 + 1):
        i = 0
        while i + p < n:
            j = i
            while j + p < n and words[j] == words[j + p]:
                j += 1
            part = words[i : j + p]
            if j > i and len(part) >= max(least, 2 * p) and not any(part[q:] == part[:-q] for q in range(1, p)):
                out.append((i, len(part), p))
            i = j + 1
    return sorted(out, key=lambda r: (r[0], r[2]))


def phrases(rng):
    """Made-up text of phrases that repeat, with other blanks between words."""
    words = []
    for _ in range(rng.randint(0, 6)):
        phrase = rng.choices("abcdefg"[: rng.randint(1, 7)], k=rng.randint(1, 8))
        words += (phrase * rng.randint(1, 9))[: rng.randint(1, 50)]
    return "".join(w + rng.choice([" ", "\n", " \t "]) for w in words)


def test_runs_equal_brute_force(spark):
    rng = random.Random(7)
    texts = [phrases(rng) for _ in range(300)] + [None, "", " \n", "x", "é 漢 " * 9, "same " * 30_000, "a b c " * 4, "a b c " * 4]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    for row in repetition.collapse_runs(docs).collect():
        words = WORD.findall(texts[row["doc_id"]] or "")
        runs = [(0, 30_000, 1)] if len(words) == 30_000 else runs_by_hand(words, 12)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row["n_words"] == len(words) and [tuple(r) for r in row["runs"]] == runs
        assert row["collapsed_text"] == " ".join(w for i, w in enumerate(words) if i not in gone)
    assert repetition.collapse_runs(docs.limit(0)).isEmpty()


@pytest.mark.parametrize("letters", [1, 2, 4])
def test_lyndon_lengths_equal_their_definition(letters):
    rng = random.Random(letters)
    for _ in range(300):
        s = [rng.randrange(letters) for _ in range(rng.randint(1, 25))]
        by_hand = [next((j for j in range(i + 1, len(s)) if s[j:] < s[i:]), len(s)) - i for i in range(len(s))]
        assert repetition.lyndon_lengths(np.array(s)).tolist() == by_hand


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_spellings_equal_brute_force(spark):
    rng = random.Random(11)
    stems = ["".join(rng.choices("abcdeé", k=rng.randint(4, 9))) for _ in range(25)]
    said = []
    for stem in stems:
        for _ in range(5):
            word, at = stem, rng.randrange(len(stem))
            word = rng.choice([word, word[:at] + word[at + 1 :], word[:at] + "ö" + word[at + 1 :], word[:at] + "b" + word[at:]])
            said += [word] * rng.randint(1, 40)
    rng.shuffle(said)
    docs = spark.createDataFrame([(" ".join(said[:400]).replace("a", "A"),), (";".join(said[400:]),), (None,), ("",)], "text string")
    counts = {w: n for w, n in Counter(said).items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {w: min(near[w], key=lambda v: (-counts[v], v)) for w in counts if near[w]}
    form = {w: v for w, v in form.items() if counts[v] >= 2 * counts[w]}

    def root(word):
        return root(form[word]) if word in form else word

    got = spelling.group_spellings(docs).collect()
    assert {r["word"]: tuple(r)[1:] for r in got} == {
        w: (n, len(near[w]), form.get(w), counts.get(form.get(w)), root(w)) for w, n in counts.items()}
    assert len(got) == len(counts) and any(root(w) != form[w] for w in form)
    assert spelling.group_spellings(docs.limit(0)).isEmpty()

"""The corpus jobs over a folder of tables, against plain Python over the same rows."""

import random
import re
import zlib
from hashlib import sha256

import pytest

import corpus_pipeline
from opsight.llm import jobs

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TAIL = " ".join(f"word{i}" for i in range(60))
# Made-up texts with addresses, numbers, license phrases and repeated lines.
TEXTS = [
    None, "", " \n ", "Write to ann@example.org or bob@mail.example.org, or call +49 (30) 1234-5678.",
    "Cards: 4111 1111 1111 1111, 4111 1111 1111 1112; hosts 10.0.0.1, 300.1.1.1 and 1.2.3.4.5",
    "All rights reserved. CC-BY: all rights, reserved; GNU General  Public\nLicense, cc by", "été \U0001f600 x@y.zz 192.168.0.1",
    f"# one\n# one\nsame line here\nsame line here\n{TAIL}", f"{TAIL} <a> | $ %", "again and again and again and again and again",
]
PHRASES = [("cc by", "cc-by"), ("general public license", "gpl"), ("all rights reserved", "reserved")]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(3)
    words = {"en": "the cat sat on a mat with the dog".split(), "de": "der hund und die katze auf dem dach".split()}
    rows = [(i, text, "s1", "en") for i, text in enumerate(TEXTS)]
    for i in range(100, 160):
        lang = ("en", "de")[i % 2]
        rows.append((i, " ".join(rng.choices(words[lang], k=40)), rng.choice(["s1", "s2", None]), lang))
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, "doc_id long, text string, source string, lang string").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, i % 2) for i in range(100, 160)], "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    return path, {r[0]: r[1] or "" for r in rows}


def by_id(df):
    rows = {r["doc_id"]: r for r in df.collect()}
    assert len(rows) == df.count()
    return rows


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def personal(text):
    def digits(m):
        return re.sub(r"[^0-9]", "", m)

    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15)}
    return {k: [(m.start(), m.end()) for m in re.finditer(p, text) if good(m.group())] for k, (p, good) in kinds.items()}


def test_personal_data(spark, folder):
    found = by_id(jobs.find_personal_data(spark, folder[0]))
    for doc, text in folder[1].items():
        spans = personal(text)
        digest = sha256(",".join(f"{k}:{a}:{b}" for k, places in spans.items() for a, b in places).encode()).hexdigest()
        assert tuple(found[doc])[:6] == (doc, *map(len, spans.values()), digest)
    assert sum(found[4][f"n_{k}"] for k in ("ip", "card")) == 3


def test_quality_rules(spark, folder):
    found = by_id(jobs.apply_quality_rules(spark, folder[0]))
    for doc, text in folder[1].items():
        words = WORD.findall(text)
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        repeated = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        row = found[doc]
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert row["base_failed"] == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (row["base_failed"] and row["kept"])


def test_licenses(spark, folder):
    found = by_id(jobs.scan_licenses(spark, folder[0]))
    for doc, text in folder[1].items():
        lower = re.sub("[A-Z]", lambda m: m.group().lower(), text)
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        places = [(i, label) for phrase, label in PHRASES for i in range(len(words))
                  if words[i:i + len(phrase.split())] == phrase.split()]
        starts = [i for i, _ in places]
        labels = sorted({label for _, label in places})
        row = found[doc]
        assert tuple(row)[1:6] == (len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(labels))
        assert set(labels) <= set(row["labels"].split(",")) and 0 <= row["score"] <= 1


def test_predictions_mark_the_held_out_fifth(spark, folder):
    languages, scores = by_id(jobs.identify_languages(spark, folder[0])), by_id(jobs.classify_quality(spark, folder[0]))
    for doc in folder[1]:
        held_out = zlib.crc32(str(doc).encode()) % 5 == 0
        assert languages[doc]["held_out"] == scores[doc]["held_out"] == held_out
        assert 0 <= scores[doc]["score"] <= 1 and scores[doc]["predicted"] == int(scores[doc]["score"] >= 0.3)
        if doc >= 100:
            assert languages[doc]["lang_pred"] == ("en", "de")[doc % 2]
    assert [languages[doc]["lang_pred"] for doc in range(3)] == ["und"] * 3


def test_repeated_passages_and_shards(spark, folder):
    found = by_id(jobs.remove_repeated_passages(spark, folder[0]))
    assert (found[7]["n_removed"], found[8]["n_removed"]) == (0, 60)
    assert found[8]["kept_sha256"] == sha256(b"<a> | $ %").hexdigest()
    shards = by_id(jobs.assign_shards(spark, folder[0]))
    for doc, text in folder[1].items():
        assert (shards[doc]["size"], shards[doc]["text_crc32"]) == (len(text.encode()) + 1, zlib.crc32(text.encode()))
    places = sorted((r["shard"], r["slot"]) for r in shards.values())
    assert places == [(s, i) for s in range(8) for i in range(sum(p[0] == s for p in places))]


def test_pipeline_runs_on_an_empty_table(spark, folder, tmp_path):
    spark.createDataFrame([(1, TAIL)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.read.parquet(f"{folder[0]}/documents.parquet").limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    out = corpus_pipeline.run(spark, str(tmp_path))
    assert out.columns[:4] == ["doc_id", "text", "source", "lang"] and out.count() == 0

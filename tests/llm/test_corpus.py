"""Corpus operators against brute force on small made-up rows, odd ones included."""

import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

import corpus_pipeline
from opsight.llm import decontaminate, language, licenses, mixing, neardup, pii, quality, rules, sharding, substrings

from opsight.llm.words import PUNCTUATION, split_words

SCHEMA = ("doc_id long, text string, lang string, source string, n_words string, score string, shard string, "
          "size string, component string, id string")
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed, n, stem="w"):
    """Invented words; equal seeds give equal text."""
    return " ".join(f"{stem}{(seed * 7919 + i * i * 31 + i * seed) % 997}" for i in range(n))


def arrow_text(text):
    raw = np.frombuffer(text.encode(), np.uint8)
    return raw, np.array([0, len(raw)])


def hashes(text):
    return split_words(*arrow_text(text), PUNCTUATION).hashes()


def frame(spark, texts, langs=None, sources=None):
    """Documents with columns whose names clash with those of the operators; an entry may be (doc_id, text)."""
    rows = []
    for i, text in enumerate(texts):
        key, text = text if isinstance(text, tuple) else (i, text)
        rows.append((key, text, (langs or ["en"])[i % len(langs or [1])], (sources or ["a", "b", None])[i % len(sources or [1, 2, 3])],
                     *["x"] * 6))
    return spark.createDataFrame(rows, SCHEMA)


ODD = [None, "", " \n\t ", "one", "é ü 漢字 😀", "a " * 3000, prose(1, 60), prose(1, 60), (7, prose(1, 60)), (None, prose(2, 40)), "7" * 5000]


@pytest.fixture(scope="module")
def odd(spark):
    return frame(spark, ODD)


@pytest.fixture(scope="module")
def empty(spark):
    return frame(spark, [])


def collect(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_odd_rows_and_empty_tables(odd, empty, spark):
    bench = spark.createDataFrame([(1, prose(2, 40)), (2, None), (3, "a b")], "item_id long, text string")
    labelled = odd.selectExpr("doc_id", "text", "doc_id % 2 AS label")
    operators = [
        lambda d: language.identify_languages(d, language.fit_language_model(d)),
        lambda d: quality.score_quality(d, quality.fit_neighbour_model(labelled)),
        lambda d: quality.score_quality(d, None),
        rules.apply_rules, pii.find_personal_data, licenses.scan_licenses, mixing.mix_sources,
        sharding.assign_shards, neardup.group_near_duplicates, substrings.remove_repeated_passages,
    ]
    for operator in operators:
        assert operator(odd).count() == len(ODD)
        assert operator(empty).count() == 0
    found = decontaminate.find_contamination(odd, bench).collect()
    assert [(r.doc_id, r.item_id) for r in found] == [(None, 1)]
    assert decontaminate.find_contamination(empty, bench).count() == 0
    assert decontaminate.find_contamination(odd, bench.where("false")).count() == 0


def test_contamination_finds_copies_and_edits_only(spark):
    item = prose(5, 40)
    edited = item.split()
    edited[7], edited[20] = "other", "word"
    docs = frame(spark, [prose(9, 80, "c"), f"{prose(8, 30, 'x')} {item} {prose(7, 30, 'y')}", " ".join(edited).upper() + "!", item[:60]])
    got = collect(decontaminate.find_contamination(docs, spark.createDataFrame([(3, item)], "item_id int, text string")))
    assert set(got) == {1, 2}
    assert (got[1].start, got[1].end, got[1].score) == (30, 70, 1.0) and got[2].score < 1


def test_contamination_finds_heavy_edits_beside_exact_copies(spark):
    item = prose(5, 40)
    edited = " ".join(f"new{i}" if i % 4 == 3 else word for i, word in enumerate(item.split()))
    docs = frame(spark, [item, f"{prose(8, 30, 'x')} {edited}", " ".join(item.split()[:12])])
    got = collect(decontaminate.find_contamination(docs, spark.createDataFrame([(3, item)], "item_id int, text string")))
    assert set(got) == {0, 1} and 0.6 < got[1].score < 0.7


def test_common_phrases_start_no_alignment(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "COMMON", 5)
    phrase = "which of the following is true"
    items = [f"{phrase} {prose(i, 30, f'item{i}x')}" for i in range(200)]
    texts = [f"{prose(i, 20, 'd')} {phrase} {prose(i, 20, 'e')}" for i in range(60)]
    index = decontaminate.SeedIndex([hashes(t) for t in items])
    words = split_words(*arrow_text(texts[0]), PUNCTUATION)
    assert not len(index.hits(words.shingles(words.hashes(), decontaminate.SEED_WORDS)[0])[0])
    # The phrase is common in documents too; many copies of an item leave its words rare.
    once = "and so it came to pass " + prose(3, 30, "once")
    texts = [f"{prose(i, 30, 'f')} and so it came to pass" for i in range(60)] + [once] * 30 + [items[7]]
    docs, bench = frame(spark, texts), spark.createDataFrame([*enumerate(items), (999, once)], "item_id int, text string")
    strays = decontaminate._stray_grams(docs, decontaminate.SeedIndex([hashes(once)]))
    assert len(strays[0]) == 4 and set(strays[1]) == {60}
    got = {(r.doc_id, r.item_id) for r in decontaminate.find_contamination(docs, bench).collect()}
    assert got == {(60 + i, 999) for i in range(30)} | {(90, 7)}


def test_many_matches_in_one_text_keep_their_places(spark):
    # Made-up addresses.
    text = "😀 " + ", ".join(f"u{i}@ex.org 10.0.{i % 256}.1" for i in range(1_500))
    spans = pii.find_personal_data(frame(spark, [text])).first().spans
    for kind, pattern in (("email", r"u\d+@ex\.org"), ("ip", r"10\.0\.\d+\.1")):
        assert [(s.start, s.end) for s in spans if s.kind == kind] == [m.span() for m in re.finditer(pattern, text)]


def test_nested_license_rules_leave_the_widest():
    notice = "licensed under the apache license, version 2.0. all rights reserved. "
    once = licenses.detect(notice)
    found = licenses.detect(notice * 2_000)
    assert [(d.start, d.label) for d in found] == [(d.start + i * len(notice), d.label) for i in range(2_000) for d in once]


def test_personal_data_spans(spark):
    # Made-up addresses and numbers; the card number and the IBAN are the usual published test values.
    text = "😀 mail a.b@ex.example.com_x@y.org or 1.2.3.4.5 300.1.1.1, card 4111 1111 1111 1111, 4111111111111112, +1 (555) 010-9999 IBAN GB82 WEST 1234 5698 7654 32"
    spans = [(s.kind, text[s.start : s.end]) for s in pii.find_personal_data(frame(spark, [text])).first().spans]
    assert spans == [("email", "a.b@ex.example.com"), ("email", "_x@y.org"), ("ip", "1.2.3.4"), ("card", "4111 1111 1111 1111"),
                     ("phone", "+1 (555) 010-9999"), ("iban", "GB82 WEST 1234 5698 7654 32")]


def test_ibans_end_before_the_next_word(spark):
    # The usual published test values, in made-up sentences.
    ibans = ["DE89 3704 0044 0532 0130 00", "GB82 WEST 1234 5698 7654 32", "NO93 8601 1117 947", "FR1420041010050500013M02606"]
    text = f"{ibans[0]} BIC COBADEFFXXX, {ibans[1]} 12 May; {ibans[2]} {ibans[3]} IBAN DE88 3704 0044 0532 0130 00"
    spans = pii.find_personal_data(frame(spark, [text])).first().spans
    assert [text[s.start : s.end] for s in spans if s.kind == "iban"] == ibans


def test_mixture_reaches_targets(spark):
    docs = frame(spark, [prose(i, 5 + i * 37 % 90) for i in range(300)], sources=["a", "b", "c", None])
    got = mixing.mix_sources(docs).collect()
    taken, target = Counter(), {}
    for r in got:
        taken[r.source_size] += r.copies * r["size"]
        target[r.source_size] = r.target
        assert 0 <= r.copies <= 3
    assert sum(target.values()) == pytest.approx(sum(r["size"] for r in got))
    assert all(abs(taken[s] / target[s] - 1) < 0.01 for s in target)
    assert sorted(got) == sorted(mixing.mix_sources(docs).collect())


def test_flight_keeps_totals():
    import random

    sizes = [1 + i * i % 50 for i in range(200)]
    end = mixing.fly(sizes, [0.3] * 200, random.Random(1))
    assert sum(end) == pytest.approx(60) and sum(s * e for s, e in zip(sizes, end)) == pytest.approx(0.3 * sum(sizes))
    assert sum(1e-6 < e < 1 - 1e-6 for e in end) <= 2


def test_classifiers_on_held_out_rows(spark):
    english, german = "the house of that man is on the hill and they see it", "das haus von dem mann ist auf dem berg und sie sehen es"
    texts = [" ".join((english, german)[i % 2].split()[i % 5 : i % 5 + 7]) for i in range(60)]
    docs = frame(spark, texts, ["en", "de"])
    model = language.fit_language_model(docs.where("doc_id < 40"))
    assert all(r.lang_pred == ("en", "de")[k % 2] for k, r in collect(language.identify_languages(docs, model)).items())
    texts = [prose(i, 30) if i % 2 else " ".join(f"{w.upper()}!!" for w in prose(i, 30).split()) for i in range(60)]
    docs = frame(spark, texts).selectExpr("doc_id", "text", "doc_id % 2 AS label")
    scores = collect(quality.score_quality(docs, quality.fit_neighbour_model(docs.where("doc_id < 40"), neighbours=5)))
    assert all((r.score > 0.5) == (k % 2 == 1) for k, r in scores.items())


def test_shared_lines_deplete_documents(spark):
    notice = "Accept all cookies to read on " + prose(3, 60)
    texts = [f"{notice}\n{prose(i, 10, 'u')}" for i in range(12)] + [prose(i, 60, "k") for i in range(20, 30)]
    got = collect(rules.apply_rules(frame(spark, texts, sources=["host"])))
    assert [got[i].kept for i in range(22)] == [False] * 12 + [True] * 10
    line = rules.apply_rules(frame(spark, ["a b c\na b c\nx # a b c\n\n"])).first()
    assert (line.n_words, line.word_chars, line.n_symbols, line.n_dup_lines, line.n_repeat_words) == (11, 11, 1, 1, 11 - 2)


def test_lines_of_many_documents_count_on_large_hosts(spark):
    notice = "Accept all cookies to read on " + prose(3, 60)
    texts = [f"{notice}\n{prose(i, 10, 'u')} {i}" for i in range(100)] + [f"{prose(i, 60, 'k')} {i}" for i in range(2000)]
    got = collect(rules.apply_rules(frame(spark, texts, sources=["host"])))
    assert [got[i].kept for i in range(2100)] == [False] * 100 + [True] * 2000


def test_licenses_resolve_overlaps(spark):
    got = licenses.scan_licenses(frame(spark, ["Under the GNU General Public License, version 3. CC-BY; all rights, reserved"])).first()
    assert [(p.word, p.label) for p in got.places] == [(3, "gpl"), (8, "cc-by"), (10, "reserved")]
    assert [d.label for d in got.detections] == ["gpl", "gpl-3.0", "cc-by"]
    assert len(licenses.rules()) > 200


def sample(pattern):
    """A text that a rule's expression matches: first choices, with every optional part."""
    marks = {r"\(": "\1", r"\)": "\2", r"\.": "\3", r"\+": "\4"}
    for escaped, mark in marks.items():
        pattern = pattern.replace(escaped, mark)
    text = re.sub(r"\\b|\(\?!.*?\)", "", pattern)
    text = re.sub(r"\[(\\?.)[^]]*\]", r"\1", text)
    text = re.sub(r"\.\{\d+,\d+\}", " ", text).replace(r"\d{4}", "2020")
    text = text.replace(r"\d", "3").replace(r"\S", "u").replace(r"\w", "book").replace(r"\s", " ")
    while "(" in text:
        text = re.sub(r"\(([^()|]*)[^()]*\)", r"\1", text)
    text = re.sub("[?*+]", "", text)
    for escaped, mark in marks.items():
        text = text.replace(mark, escaped[1])
    return text


def test_every_license_rule_is_reached():
    for rule in licenses.rules():
        text = sample(rule.pattern.pattern)
        for words in (text, text.replace(" ", "\n")):
            assert rule.pattern.search(words) and rule.keyword in words, (rule, words)
            assert licenses.detect(words), (rule, words)
    assert [d.label for d in licenses.detect("tous droits réservés")] == ["reserved"]


def test_near_duplicates_equal_brute_force(spark):
    base = prose(4, 80).split()
    texts = [" ".join(base[:k] + [f"new{k}"] + base[k + 1 :]) for k in range(0, 80, 4)] + [" ".join(base), " ".join(base).upper(), None, "a b", "a b"]
    sets = []
    for text in texts:
        words = [w.lower() for w in WORD.findall(text or "")]
        sets.append({tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(1, len(words))))})
    root = list(range(len(texts)))
    for _ in texts:
        for a, b in combinations(range(len(texts)), 2):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                root[a] = root[b] = min(root[a], root[b])
    got = collect(neardup.group_near_duplicates(frame(spark, texts)))
    assert [got[i].component_id for i in range(len(texts))] == root
    assert [got[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]


def test_groups_of_a_bucket_are_linked_by_whole_sets(spark):
    # Pairs of 700 shingles with 600 in common (75%), each in one bucket with an unrelated text.
    texts, members = [], []
    for k in range(300):
        words = [f"{k}x{i}" for i in range(804)]
        texts += [(3 * k, " ".join(words[:704])), (3 * k + 1, " ".join(words[100:])), (3 * k + 2, f"other {k} " * 300)]
        members += [(3 * k + i, k, 3) for i in range(3)]
    groups = spark.createDataFrame([], "id long, component long")
    links = neardup._links_between_groups(spark.createDataFrame(members, "id long, bucket long, size long"), groups, frame(spark, texts))
    assert sorted((r.a, r.b) for r in links.collect()) == [(3 * k, 3 * k + 1) for k in range(300)]


def test_repeated_passages_equal_brute_force(spark):
    shared = prose(6, 45)
    texts = [f"{prose(1, 9, 'p')} {shared}", f"{shared} {prose(2, 30, 'q')}", "z " * 50, f"{shared[:140]} {prose(3, 25, 'r')} {shared[90:]}"]
    seen, expected = set(), []
    for text in texts:
        words, gone = WORD.findall(text), set()
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            gone |= set(range(i, i + 20)) if window in seen else set()
            seen.add(window)
        expected.append(" ".join(w for i, w in enumerate(words) if i not in gone))
    got = collect(substrings.remove_repeated_passages(frame(spark, texts)))
    assert [got[i].kept_text for i in range(4)] == expected


def test_shards_are_even_and_keep_equal_texts_together(spark):
    got = sharding.assign_shards(frame(spark, [prose(i // 2, 20) for i in range(400)])).collect()
    size, slots, home = Counter(), {}, {}
    for r in got:
        size[r.shard] += r["size"]
        slots.setdefault(r.shard, []).append(r.slot)
        assert home.setdefault(r.text_crc32, r.shard) == r.shard
        assert r.text_crc32 == zlib.crc32(prose(r.doc_id // 2, 20).encode())
    assert len(size) == 8 and max(size.values()) < 1.1 * min(size.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


@pytest.mark.parametrize("sizes", [[5, 1, 1, 1, 1], [1, 9, 1, 1, 1, 1], [3, 3, 3, 3], [1, 2], []])
def test_cuts_are_minimax(sizes):
    def largest(cuts):
        return max(sum(sizes[a:b]) for a, b in zip([0, *cuts], [*cuts, len(sizes)]))

    best = min(largest(c) for c in combinations(sorted([*range(len(sizes) + 1)] * 2), 2))
    assert largest(sharding.cut_evenly(sizes, 3)) == best


def test_pipeline_stages_keep_columns(spark, odd, tmp_path):
    spark.createDataFrame([(1, prose(50, 30))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = odd
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == odd.columns, name
        docs = docs.cache()
    last = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
    assert set(last.columns) == set(odd.columns) and last.where("shard between 0 and 7").count() == docs.count()


def test_rare_languages_are_learned(spark):
    # Made-up languages: one has a single row among thousands.
    common = [(i, prose(i, 12, "ab"), "xx") for i in range(3_000)]
    docs = spark.createDataFrame([*common, (5_000, "zurrq kvelp " * 6, "yy")], "doc_id long, text string, lang string")
    model = language.fit_language_model(docs, max_rows=200)
    assert model.languages == ["xx", "yy"] and model.log_prior[0] > -0.001
    assert model.predict(["kvelp zurrq", prose(9, 5, "ab")])[0] == ["yy", "xx"]


def test_line_breaks_tell_texts_apart(spark):
    # Equal words, other lines: the notice is a line of its own in some of the texts only.
    notice, texts = "all of this is boilerplate text here", []
    for i in range(40):
        words = prose(i, 60, "q").split()
        texts += [f"{' '.join(words)}\n{notice}", f"{' '.join(words)} {notice}"]
    got = collect(rules.apply_rules(frame(spark, texts, sources=["a"])))
    assert all(got[i].n_removed == (0 if i % 2 else 7) for i in range(80))

"""Normalised texts, classifier terms and content keys have the stated values."""

import os
import re
import unicodedata

import pytest
from pyspark.sql import functions as F

from opsight.functions import text as tx
from opsight.plans import tickets as tp
from opsight.sources.tables import read_table

def py_terms(normalized):
    s = normalized.lower()
    s = "".join(ch for ch in unicodedata.normalize("NFKD", s) if not unicodedata.combining(ch))
    toks = re.findall(r"[^\W]{2,}", s)
    return toks + [f"{a} {b}" for a, b in zip(toks, toks[1:])]


# Made-up strings with the text that each must become.
NORMALIZED = [
    ("cant connect to VPN", "cannot connect to virtual private network"),
    ("vpn, pls", "vpn, please"),
    ("512 kb", "512 knowledge base"),
    ("see https://x.io/a?b=1 now", "see [url] now"),
    ("www.example.com/x", "[url]"),
    ("http://", "http://"),
    ("mail <bob@corp.com>, 999.1.1.1 err 0x8004", "mail [email] [ip] error [hex]"),
    ("a@b@c.d x@y", "[email] x@y"),
    ("0X1F", "0x1f"),
    ("boom\n at a.B.c(B.java:1)\n at d.E.f(E.java:2)", "boom [stacktrace] [stacktrace]"),
    ("heyyyyy 10000 aaa", "heyy 100 aaa"),
    ("why??", "why!"),
    ("DB   down!!!???", "database down!"),
    ("AAaa", "aaaa"),
    ("srv-01 K8S cpu 99%", "srv-01 kubernetes central processing unit 99%"),
    ("\u00c3\u00a9t\u00c3\u00a9 &amp; &lt;b&gt;", "\u00e9t\u00e9 & <b>"),
    ("\u201cquoted\u201d \u2018x\u2019 \ufb01le", "\"quoted\" 'x' file"),
    ("line1\r\nline2\u2028line3", "line1 line2 line3"),
    (" \t\n\u00a0", "no description provided"),
    ("", "no description provided"),
    (None, "no description provided"),
]


def test_normalized_strings(spark):
    df = spark.createDataFrame([(i, s) for i, (s, _) in enumerate(NORMALIZED)], "i int, t string")
    got = {r["i"]: r["n"] for r in df.select("i", tx.normalize_text(F.col("t")).alias("n")).collect()}
    assert [got[i] for i in range(len(NORMALIZED))] == [n for _, n in NORMALIZED]


def test_terms_match_python(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    prepared = tp.prepare(read_table(spark, base, "tickets"), read_table(spark, base, "screenshot_text"))
    rows = prepared.select("normalized", tx.classifier_terms(F.col("normalized")).alias("t")).collect()
    bad = [r["normalized"][:60] for r in rows if list(r["t"]) != py_terms(r["normalized"])]
    assert not bad, bad[:3]


# Made-up strings from several scripts with the terms that each must give.
TERMS = [
    ("Caf\u00e9 d\u00e9j\u00e0 vu ok", ["cafe", "deja", "vu", "ok", "cafe deja", "deja vu", "vu ok"]),
    ("\u304c\u304e", ["\u304b\u304d"]),
    ("\U0001d5ba\U0001d5bb x", ["ab"]),
    ("\ud55c", ["\u1112\u1161\u11ab"]),
    ("\uff76\uff9e\uff76", ["\u30ab\u30ab"]),
    ("\U0001f600 up", ["up"]),
    ("", []),
]


def test_terms_of_many_scripts(spark):
    df = spark.createDataFrame([(i, s) for i, (s, _) in enumerate(TERMS)], "i int, t string")
    got = {r["i"]: r["n"] for r in df.select("i", tx.classifier_terms(F.col("t")).alias("n")).collect()}
    assert [got[i] for i in range(len(TERMS))] == [n for _, n in TERMS]


@pytest.mark.parametrize("text,expected", [("abc", "ba7816bf8f01cfea")])
def test_content_key_value(spark, text, expected):
    row = spark.createDataFrame([(text,)], "t string").select(tx.content_key(F.col("t")).alias("k")).first()
    assert row["k"] == expected

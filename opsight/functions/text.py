"""Ticket-text functions as native Column expressions.

Every step is a built-in Spark expression (``replace``, ``regexp_replace``,
``translate``, higher-order array functions), so normalisation runs with no
Python on the executors.  Only the accents of texts with characters beyond the
Latin and neighbouring scripts are stripped in Arrow batches.  Patterns carry
``(?U)`` so ``\\s``, ``\\S``, ``\\d`` and ``\\b`` follow Unicode, and the
repeat pattern carries ``(?d)`` so ``.`` excludes only the newline.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

NO_DESCRIPTION = "no description provided"

# Text damage repaired by text_repair, applied in this order.
# (1) HTML entities, (2) UTF-8 read as Latin-1 / cp1252, (3) curly quotes,
# (4) ligatures.
REPAIRS = [
    ("&amp;", "&"), ("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"),
    ("&apos;", "'"), ("&nbsp;", "\u00a0"),
    ("Ã©", "é"), ("Ã¨", "è"), ("Ã¡", "á"), ("Ã³", "ó"), ("Ã¤", "ä"), ("Ã¶", "ö"),
    ("Ã¼", "ü"), ("Ã±", "ñ"), ("Ã§", "ç"),
    ("â€™", "'"), ("â€˜", "'"), ("â€œ", '"'), ("â€\x9d", '"'), ("â€“", "-"), ("â€”", "-"),
    ("‘", "'"), ("’", "'"), ("“", '"'), ("”", '"'),
    ("ﬁ", "fi"), ("ﬂ", "fl"), ("ﬀ", "ff"),
]

# Masking patterns, in the order they are applied, with their tokens.
URL_PATTERN = r"(?U)https?://\S+|www\.\S+"
# \S+@\S+\.\S+ always matches a whole non-space run (the greedy parts reach its
# end and any later start also works from the run's start), so the run is
# matched directly: linear time instead of quadratic backtracking on long runs.
EMAIL_PATTERN = r"(?U)(?<!\S)(?=\S[^\s@]*@\S+\.\S)\S+"
IP_PATTERN = r"(?U)\b\d{1,3}(?:\.\d{1,3}){3}\b"
HEX_PATTERN = r"(?U)\b0x[0-9a-fA-F]+\b"
STACK_FRAME_PATTERN = r"(?U)\s+at\s+\S+\(\S+\)"
REPEAT_PATTERN = r"(?Ud)(.)\1{3,}"
BANG_PATTERN = r"[!?]{2,}"

# IT abbreviations expanded as whole lower-case tokens.
ABBREVIATIONS = {
    "pls": "please", "plz": "please", "cant": "cannot",
    "wont": "will not", "isnt": "is not", "doesnt": "does not",
    "vpn": "virtual private network", "cpu": "central processing unit",
    "mem": "memory", "hdd": "hard disk", "ssd": "solid state drive",
    "os": "operating system", "kb": "knowledge base",
    "usr": "user", "pwd": "password", "config": "configuration",
    "db": "database", "vm": "virtual machine", "k8s": "kubernetes",
    "svc": "service", "srv": "server", "err": "error",
}

# Characters that the accent tables below do not cover: kana, Hangul, presentation forms, mathematical letters.
BEYOND_TABLES = r"[\x{2500}-\x{FAFF}\x{FB50}-\x{FEFF}\x{FFF0}-\x{10FFFF}]"
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"
# Private-use character marking text that needs a multi-character expansion.
SENTINEL = "\ue000"


def has_text(c: Column) -> Column:
    """True when ``c`` holds a character that is not Unicode white space."""
    return F.coalesce(c.rlike(r"(?U)\S"), F.lit(False))


def strip_unicode(c: Column) -> Column:
    """Remove surrounding Unicode white space (``trim`` only strips spaces)."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def text_repair(c: Column) -> Column:
    for bad, good in REPAIRS:
        c = F.replace(c, F.lit(bad), F.lit(good))
    return c


def mask_entities(c: Column) -> Column:
    c = F.regexp_replace(c, URL_PATTERN, " [URL] ")
    c = F.regexp_replace(c, EMAIL_PATTERN, " [EMAIL] ")
    c = F.regexp_replace(c, IP_PATTERN, " [IP] ")
    return F.regexp_replace(c, HEX_PATTERN, " [HEX] ")


def mask_stacktraces(c: Column) -> Column:
    return F.regexp_replace(c, STACK_FRAME_PATTERN, " [STACKTRACE] ")


def collapse_repeats(c: Column) -> Column:
    c = F.regexp_replace(c, REPEAT_PATTERN, "$1$1")
    return F.regexp_replace(c, BANG_PATTERN, "!")


def _abbreviation_map() -> Column:
    kv = []
    for k, v in ABBREVIATIONS.items():
        kv += [F.lit(k), F.lit(v)]
    return F.create_map(*kv)


def expand_abbreviations(c: Column) -> Column:
    """Lower-case, split on Unicode white space, expand tokens, rejoin."""
    abbrev = _abbreviation_map()
    tokens = F.filter(F.split(F.lower(c), r"(?U)\s+"), lambda t: t != "")
    expanded = F.transform(tokens, lambda t: F.coalesce(F.try_element_at(abbrev, t), t))
    return F.when(c.isNotNull(), F.array_join(expanded, " "))


def normalize_text(c: Column) -> Column:
    """Repair, mask, collapse, lower-case and expand; blanks get a fixed text."""
    body = expand_abbreviations(collapse_repeats(mask_stacktraces(mask_entities(text_repair(c)))))
    return F.when(has_text(c), body).otherwise(F.lit(NO_DESCRIPTION))


def content_key(c: Column) -> Column:
    """First 16 hex digits of the SHA-256 of the UTF-8 text."""
    return F.substring(F.sha2(c, 256), 1, 16)


@lru_cache(maxsize=1)
def _accent_tables():
    """Accent-stripping tables derived from Unicode compatibility decomposition.

    ``single``: characters whose decomposition, without combining marks, is one
    character; ``drop``: characters that vanish (combining marks);
    ``multi``: Latin-range characters that expand to several characters with a
    letter or digit among them (ligatures, digraphs, fractions).
    """
    src, dst, drop, multi = [], [], [], []
    ranges = list(range(0x80, 0x3000)) + list(range(0xFB00, 0xFB50)) + list(range(0xFF00, 0xFFF0))
    for cp in ranges:
        ch = chr(cp)
        d = "".join(x for x in unicodedata.normalize("NFKD", ch) if not unicodedata.combining(x))
        if d == ch:
            continue
        if d == "":
            drop.append(ch)
        elif len(d) == 1:
            src.append(ch)
            dst.append(d)
        elif cp < 0x2500 or cp >= 0xFB00:
            if any(x.isalnum() or x == "_" for x in d):
                multi.append((ch, d))
    return "".join(src) + "".join(drop), "".join(dst), multi


def _decompose(text: str) -> str:
    return "".join(ch for ch in unicodedata.normalize("NFKD", text) if not unicodedata.combining(ch))


@lru_cache(maxsize=1)
def _decompose_batches():
    @F.pandas_udf("string")
    def decompose(texts: pd.Series) -> pd.Series:
        return texts.map(_decompose, na_action="ignore")
    return decompose


def strip_accents(c: Column) -> Column:
    """Compatibility-decompose and drop combining marks.

    Texts with characters that the tables lack go through Python in Arrow
    batches, where all other rows are null and cost nothing.  Of the rest, rows holding a multi-character expansion are found with one ``translate``
    to a private-use sentinel (a constant-time lookup per character); only
    those rows run the ``replace`` chain.
    """
    matching, replace, multi = _accent_tables()
    other = _decompose_batches()(F.when(c.rlike(BEYOND_TABLES), c))
    expanded = c
    for ch, d in multi:
        expanded = F.replace(expanded, F.lit(ch), F.lit(d))
    sources = "".join(ch for ch, _ in multi)
    flagged = F.instr(F.translate(c, sources, SENTINEL * len(sources)), SENTINEL) > 0
    c = F.when(flagged, expanded).otherwise(c)
    return F.coalesce(other, F.translate(c, matching, replace))


def word_tokens(c: Column) -> Column:
    """Runs of 2+ Unicode letters, digits or underscores, in text order."""
    return F.regexp_extract_all(c, F.lit(TOKEN_PATTERN), 0)


def unigrams_and_bigrams(tokens: Column) -> Column:
    n = F.size(tokens)
    left = F.slice(tokens, 1, F.greatest(n - 1, F.lit(0)))
    right = F.slice(tokens, 2, F.greatest(n - 1, F.lit(0)))
    bigrams = F.zip_with(left, right, lambda a, b: F.concat_ws(" ", a, b))
    return F.concat(tokens, bigrams)


def classifier_terms(normalized: Column) -> Column:
    """Classifier terms: lower-case, accents stripped, unigrams then bigrams."""
    return unigrams_and_bigrams(word_tokens(strip_accents(F.lower(normalized))))


def kb_terms(indexed_text: Column) -> Column:
    """Knowledge-base terms: lower-case, accents kept, unigrams only."""
    return word_tokens(F.lower(indexed_text))

"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust the score.

Everything is a column expression: one scan, no shuffle.  Java's regular
expressions give the matches and the pieces between them; the lengths of both
give each match's place in code points.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PART = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_DIGITS = "regexp_replace(s.value, '[^0-9]', '')"
# An IBAN's characters from the fifth on, then the first four; letters count as 10 to 35.
_MOD_97 = """aggregate(
    split(regexp_replace(concat(substring(replace(s.value, ' ', ''), 5), left(s.value, 4)), '(.)', '$1,'), ','), 0,
    (sum, c) -> CASE WHEN c = '' THEN sum WHEN c >= 'A' THEN (sum * 100 + ascii(c) - 55) % 97
                     ELSE (sum * 10 + ascii(c) - 48) % 97 END)"""

# Countries by the length of their IBANs, so that a match ends where the IBAN does and not in the words after it.
_IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR",
    27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU"}
_IBAN = "|".join(f"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
                 for length, codes in _IBAN_COUNTRIES.items())


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    ``needs`` is a pattern that every text with a match holds and is cheap to
    test.  ``check`` is SQL over the span ``s``.  ``base`` is the score of a
    checked span before its context counts, and spans under ``least`` go.
    """

    name: str
    needs: str
    pattern: str
    check: str
    context: str
    base: float
    least: float = 0.0


# Quantifiers are possessive and start at the head of a run, so a long run of digits or letters is read once.
KINDS = (
    Kind("email", "@", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         "true", "mail|contact|kontakt|write|address", 0.8),
    Kind("ip", r"[0-9]\.[0-9]", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
         rf"s.value rlike r'^{_PART}(?:\.{_PART}){{3}}$'", "ip|host|server|login|address", 0.6),
    Kind("card", "[0-9][ -]?[0-9]", r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){15,18}+(?![ -]?[0-9])",
         f"length({_DIGITS}) BETWEEN 16 AND 19 AND luhn_check({_DIGITS})", "card|visa|credit|payment|karte|carte|tarjeta", 0.8),
    Kind("phone", r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]",
         f"length({_DIGITS}) BETWEEN 8 AND 15", "phone|call|tel|mobile|fax", 0.7),
    Kind("iban", "[A-Z]{2}[0-9]{2}", rf"(?<![A-Za-z0-9])(?:{_IBAN})(?![A-Za-z0-9])",
         f"{_MOD_97} = 1", "iban|account|bank|konto|compte|cuenta", 0.8, 0.5),
    Kind("ssn", "[0-9]-[0-9]{2}-[0-9]", r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])",
         "true", "ssn|social|security", 0.4, 0.5),
)
_DOUBT = "example|sample|test|dummy|version"
_NEAR = 40
_BLOCK = 256


def _ends(kind: Kind) -> Column:
    """Where each match ends, in code points: running sums, taken in blocks so that long lists aren't copied per match."""
    m, p = f"m_{kind.name}", f"p_{kind.name}"
    steps = F.expr(f"transform(sequence(0, size({m}) - 1), i -> length({p}[i]) + length({m}[i]))")

    def running(values: Column, start: Column) -> Column:
        return F.aggregate(values, F.array(start), lambda a, x: F.array_append(a, F.element_at(a, -1) + x))

    def blocks(a: Column) -> Column:
        each = F.transform(F.sequence(F.lit(0), F.floor((F.size(a) - 1) / _BLOCK).cast("int")), lambda b: F.slice(a, b * _BLOCK + 1, F.lit(_BLOCK)))
        totals = F.transform(each, lambda x: F.aggregate(x, F.lit(0), lambda n, y: n + y))
        return F.flatten(F.zip_with(each, F.slice(running(totals, F.lit(0)), F.lit(1), F.size(each)), lambda x, start: F.slice(
            running(x, start), F.lit(2), F.size(x))))

    # Held in an array of one, each value is worked out once.
    return F.when(F.size(m) > 0, F.flatten(F.transform(F.array(steps), blocks)))


def _spans(kind: Kind) -> Column:
    """Checked and scored spans of one kind, from its columns of matches, of their ends and of the pieces between them."""
    m, p, e = (f"{part}_{kind.name}" for part in "mpe")
    checked = f"filter(transform({m}, (v, i) -> named_struct('value', v, 'i', i)), s -> {kind.check})"
    near = f"lower(concat(right({p}[s.i], {_NEAR}), ' ', left({p}[s.i + 1], {_NEAR})))"
    scored = f"""transform(transform({checked}, s -> named_struct(
            'start', {e}[s.i] - length(s.value), 'end', {e}[s.i], 'near', {near})), s -> named_struct(
        'kind', '{kind.name}', 'start', s.start, 'end', s.end, 'score', {kind.base}D
            + IF(s.near rlike '{kind.context}', 0.2D, 0D) - IF(s.near rlike '{_DOUBT}', 0.2D, 0D)))"""
    empty = "cast(array() AS array<struct<kind: string, start: int, end: int, score: double>>)"
    return F.expr(f"IF(size({m}) > 0, filter({scored}, s -> s.score >= {kind.least}D), {empty})")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` of every row: kind, start, end (code points, end exclusive) and score.

    Spans come by kind in the order of ``KINDS``, then by start.  Null and empty
    texts have none.  Spans of different kinds may overlap.
    """
    found = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = found.select("*", *[
        F.when(F.col("text").rlike(k.needs), F.regexp_extract_all("text", F.lit(k.pattern), F.lit(0))).otherwise(
            F.array().cast("array<string>")).alias(f"m_{k.name}") for k in KINDS])
    found = found.select("*", *[F.when(F.size(f"m_{k.name}") > 0, F.split("text", k.pattern, -1)).alias(f"p_{k.name}")
                                for k in KINDS])
    found = found.select("*", *[_ends(k).alias(f"e_{k.name}") for k in KINDS])
    return found.select("doc_id", F.concat(*[_spans(k) for k in KINDS]).alias("spans"))


def spans_text(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

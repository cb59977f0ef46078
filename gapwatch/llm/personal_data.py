"""Personal data in texts: patterns, checksums and context, in built-in functions.

Patterns propose spans; number ranges and checksums (Luhn for cards, modulo 97
for bank accounts) confirm them; words shortly before a span raise its score.
Emails, network addresses, card and phone numbers that pass their checks are
always reported, other kinds from a score of 0.5.  The patterns are possessive
where that changes no match, so that long runs of digits or letters are read
once, without recursion.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gapwatch.llm.tables import read

#: Code points before a span in which context words count.
CONTEXT = 40


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def passes_luhn(match: Column) -> Column:
    """Whether the digits in a match end with their right check digit."""

    def value(digit: Column, place: Column) -> Column:
        double = digit.cast("int") * 2
        return F.when(place % 2 == 0, digit.cast("int")).otherwise(double - F.when(double > 9, 9).otherwise(0))

    each = F.transform(F.split(F.reverse(_digits(match)), ""), value)
    return F.aggregate(each, F.lit(0), lambda total, v: total + v) % 10 == 0


def passes_mod97(match: Column) -> Column:
    """Whether an account number, its first four signs last, is 1 modulo 97."""
    signs = F.replace(match, F.lit(" "), F.lit(""))
    moved = F.concat(F.substring(signs, 5, 40), F.substring(signs, 1, 4))

    def step(rest: Column, sign: Column) -> Column:
        letter = F.ascii(sign) >= 65
        return F.when(letter, rest * 100 + F.ascii(sign) - 55).otherwise(rest * 10 + F.ascii(sign) - 48) % 97

    return F.aggregate(F.split(moved, ""), F.lit(0), step) == 1


def _is_address(match: Column) -> Column:
    return F.forall(F.split(match, "[.]"), lambda p: F.regexp_replace(p, "^0+(?=[0-9])", "").rlike(
        "^(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"
    ))


#: Signs of an account number after its country and check digits, by country.
ACCOUNT_SIGNS = {
    11: "NO",
    12: "BE",
    14: "DK FI FK FO GL SD",
    15: "MK SI",
    16: "AT BA EE KZ LT LU MN XK",
    17: "CH HR LI LV",
    18: "BG BH CR DE GB GE IE ME RS VA",
    19: "AE GI IL IQ OM SO TL",
    20: "AD CZ ES MD PK RO SA SE SK TN VG",
    21: "AO CV LY MZ PT ST GW",
    22: "DZ IR IS TR",
    23: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR TD",
    24: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
    25: "BR EG PS QA UA",
    26: "JO KW MU YE",
    27: "MT SC",
    28: "LC",
    29: "RU",
}

_ACCOUNT = "|".join(
    f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{signs}}}" for signs, countries in ACCOUNT_SIGNS.items()
)


@dataclass(frozen=True)
class Kind:
    """How one kind of span is proposed, confirmed and scored."""

    name: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    context: str
    always: bool = False


KINDS = [
    Kind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda m: F.lit(True),
        0.9,
        r"(?i)\b(?:e-?mail|contact|write)\b",
        always=True,
    ),
    Kind(
        "ip",
        r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _is_address,
        0.6,
        r"(?i)\b(?:ip|address|host|server)\b",
        always=True,
    ),
    Kind(
        "card",
        r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){15,18}+(?![ -]?[0-9])",
        passes_luhn,
        0.8,
        r"(?i)\b(?:card|visa|credit|payment)\b",
        always=True,
    ),
    Kind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda m: F.length(_digits(m)).between(8, 15),
        0.7,
        r"(?i)\b(?:phone|tel|call|mobile|fax)\b",
        always=True,
    ),
    Kind(
        "iban",
        rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{_ACCOUNT})(?![A-Za-z0-9])",
        passes_mod97,
        0.7,
        r"(?i)\b(?:iban|account|bank|konto)\b",
    ),
    Kind(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        lambda m: ~m.rlike("^(?:000|666|9)|-00-|-0000$"),
        0.3,
        r"(?i)\b(?:ssn|social security|tax id)\b",
    ),
]

SPAN = "struct<kind: string, start: int, end: int, score: double>"


def spans_of(text: Column, hits: Column, kind: Kind) -> Column:
    """Confirmed spans of a kind, from all matches of its pattern in order.

    A match's place is the length of what stands between the matches, and of
    the matches, before it.
    """

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["hit"])
        before = F.substring(text, F.greatest(start - CONTEXT, F.lit(0)) + 1, F.least(start, F.lit(CONTEXT)))
        score = F.lit(kind.score) + F.when(before.rlike(kind.context), 0.3).otherwise(0.0)
        good = kind.confirm(pair["hit"]) if kind.always else kind.confirm(pair["hit"]) & (score >= 0.5)
        span = F.struct(F.lit(kind.name).alias("kind"), start.alias("start"), end.alias("end"), F.least(score, F.lit(1.0)).alias("score"))
        found = F.when(good, F.concat(state["spans"], F.array(span.cast(SPAN)))).otherwise(state["spans"])
        return F.struct(end.alias("at"), found.alias("spans"))

    none = F.array().cast(f"array<{SPAN}>")
    pairs = F.arrays_zip(F.slice(F.split(text, kind.pattern, -1), 1, F.size(hits)).alias("gap"), hits.alias("hit"))
    first = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    return F.when(F.size(hits) > 0, F.aggregate(pairs, first, step, lambda s: s["spans"])).otherwise(none)


def find_personal_data(docs: DataFrame, kinds: list[Kind] = KINDS) -> DataFrame:
    """All columns of ``docs`` and ``spans``, an array of (kind, start, end, score).

    Places count code points from 0, ends exclusive; spans are ordered by kind,
    as ``kinds`` lists them, then by start, and may overlap between kinds.  Null
    and empty texts have no spans; repeated rows stay; a column named spans is
    replaced.
    """
    text = F.coalesce("text", F.lit(""))
    hits = docs.select("*", *[F.regexp_extract_all(text, F.lit(k.pattern), F.lit(0)).alias(f"_hits_{k.name}") for k in kinds])
    found = F.concat(*[spans_of(text, F.col(f"_hits_{k.name}"), k) for k in kinds])
    return hits.withColumn("spans", found).drop(*[f"_hits_{k.name}" for k in kinds])


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with every span of personal data replaced by its kind in brackets.

    Overlapping spans are replaced as one, under the name of the first.
    """
    text, spans = F.col("text"), F.array_sort(
        F.transform("_spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    )

    def step(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        added = F.concat(state["text"], gap, F.lit("["), F.upper(span["kind"]), F.lit("]"))
        fresh = span["start"] >= state["at"]
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"), F.when(fresh, added).otherwise(state["text"]).alias("text")
        )

    masked = F.aggregate(
        spans,
        F.struct(F.lit(0).alias("at"), F.lit("").alias("text")),
        step,
        lambda s: F.concat(s["text"], F.substring(text, s["at"] + 1, F.length(text))),
    )
    own = docs.withColumnRenamed("spans", "_own_spans") if "spans" in docs.columns else docs
    found = find_personal_data(own).withColumnRenamed("spans", "_spans")
    out = found.withColumn("text", F.when(F.size("_spans") > 0, masked).otherwise(text)).drop("_spans")
    return out.withColumnRenamed("_own_spans", "spans")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in all documents."""

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    found = find_personal_data(read(spark, folder, "documents").select("doc_id", "text"))
    base = [k.name for k in KINDS if k.always]

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of(k)).cast("long").alias(f"n_{k}") for k in base]
    always = of(*base)
    return found.select("doc_id", *counts, F.sha2(listed(always), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))

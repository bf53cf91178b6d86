"""Finds and masks personal data with Spark SQL functions alone.

Patterns propose spans. Checks then confirm or drop them: the Luhn sum of card numbers, the
remainder mod 97 of bank account numbers, the range of address parts, the number of digits.
A span's score rises when its check passes and when a word such as "phone" or "card" stands
just before it; the kinds whose pattern alone says little are kept only with such support.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters before a span in which a context word counts, and the least score to keep a span.
CONTEXT, LEAST_SCORE = 40, 0.5
#: Items folded, and characters of text kept, together.
BLOCK = 256

_SPAN = "struct<start:int,end:int>"
_SCORED = "array<struct<kind:string,start:int,end:int,score:double>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _digit_count(least: int, most: int) -> Callable[[Column], Column]:
    return lambda value: F.length(_digits(value)).between(least, most)


def luhn(value: Column) -> Column:
    """True if the digits of the value pass the Luhn check: from the right, every second one doubled."""
    digits = F.split(F.reverse(_digits(value)), "")
    worth = F.transform(digits, lambda x, i: F.when(i % 2 == 0, x.cast("int")).otherwise(F.element_at(F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9]), x.cast("int") + 1)))
    return F.aggregate(worth, F.lit(0), lambda total, x: total + x) % 10 == 0


def mod_97(value: Column) -> Column:
    """True if a bank account number, its first four characters moved to the end and letters
    read as 10 to 35, leaves the remainder 1."""
    plain = F.regexp_replace(value, " ", "")
    moved = F.split(F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4)), "")

    def step(rest: Column, x: Column) -> Column:
        number = F.when(x.between("0", "9"), F.ascii(x) - 48).otherwise(F.ascii(x) - 55)
        return (rest * F.when(number > 9, 100).otherwise(10) + number) % 97

    return F.aggregate(moved, F.lit(0), step) == 1


#: Characters of a bank account number, by the country codes that begin it.
_IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI BL CF CG CM DJ FR GA GF GP GQ GR IT KM MC MF MG MQ MR NC PF PM RE SM TD TF WF YT",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}
# The length is part of the pattern, so that a match ends before the words that follow.
_IBAN = "|".join(rf"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length - 4}}}" for length, codes in _IBAN_LENGTHS.items())
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


@dataclass(frozen=True)
class Kind:
    """One kind of personal data: `hint` is a character class without which no match exists,
    `check` confirms a match, `own_score` is the score of a confirmed one without context."""

    name: str
    hint: str
    pattern: str
    check: Callable[[Column], Column]
    own_score: float
    context: str


# Possessive quantifiers and the guards before a run keep matching linear in the text length;
# they change nothing about what matches.
BASE_KINDS = (
    Kind("email", "@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", lambda v: F.lit(True), 0.9, "mail|contact|write"),
    Kind("ip", ".", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", lambda v: v.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"), 0.7, "address|host|server|ip"),
    Kind("card", "", r"[0-9](?:[\x20-]?[0-9])++", lambda v: _digit_count(13, 19)(v) & luhn(v), 0.8, "card|credit|visa|pay"),
    Kind("phone", "+", r"\+[0-9][\x20().0-9-]+[0-9]", _digit_count(9, 15), 0.7, "phone|tel|call|fax"),
)
MORE_KINDS = (
    Kind("iban", "", rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{_IBAN})(?![A-Za-z0-9])", mod_97, 0.9, "iban|account|bank"),
    Kind("local_phone", "", r"(?<![0-9+.-])(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}(?![0-9.-])", _digit_count(10, 10), 0.3, "phone|tel|call|fax"),
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is computed once, however often `body` uses it."""
    return F.transform(F.array(value), body)[0]


def _running(items: Column, made: str, step: Callable[[Column, Column], Column]) -> Column:
    """What `step` makes of all items, in order, as an array of the type `made`.

    `step` gets the state (at, made) and an item and returns the next state. Adding to an
    array copies it, so each block of items has an array of its own.
    """

    def block(state: Column, items: Column) -> Column:
        start = F.struct(state["at"].alias("at"), F.array().cast(f"array<{made}>").alias("made"))
        return F.aggregate(items, start, step, lambda inner: F.struct(inner["at"].alias("at"), F.concat(state["made"], F.array(inner["made"])).alias("made")))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<array<{made}>>").alias("made"))
    blocks = _let(items, lambda x: F.transform(F.sequence(F.lit(0), F.size(x), F.lit(BLOCK)), lambda i: F.slice(x, i + 1, BLOCK)))
    return F.flatten(F.aggregate(blocks, start, block, lambda state: state["made"]))


def _blocks(text: Column) -> Column:
    """The text cut into pieces of BLOCK characters, the last one shorter."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))


def _part(blocks: Column, start: Column, end: Column) -> Column:
    """The characters from start to end. Counting them from the front of a long text, for each
    of its many spans, would take too long."""
    first = F.floor(start / BLOCK).cast("int")
    some = F.slice(blocks, first + 1, F.floor(end / BLOCK).cast("int") - first + 1)
    return F.substring(F.array_join(some, ""), start % BLOCK + 1, end - start)


def _spans(text: Column, kind: Kind) -> Column:
    """The confirmed spans of a kind, in order: the texts between matches tell where they lie."""

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + F.length(x["between"])
        end = start + F.length(x["value"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        confirmed = x["value"].isNotNull() & kind.check(x["value"])
        return F.struct(F.coalesce(end, start).alias("at"), F.when(confirmed, F.concat(state["made"], span)).otherwise(state["made"]).alias("made"))

    found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    pieces = F.zip_with(found, F.split(text, kind.pattern, -1), lambda value, rest: F.struct(value.alias("value"), rest.alias("between")))
    return F.when(F.contains(text, F.lit(kind.hint)), _running(pieces, _SPAN, step)).otherwise(F.array().cast(f"array<{_SPAN}>"))


def _scored(blocks: Column, spans: Column, kind: Kind) -> Column:
    def score(span: Column) -> Column:
        before = F.lower(_part(blocks, F.greatest(span["start"] - CONTEXT, F.lit(0)), span["start"]))
        return F.struct(
            F.lit(kind.name).alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
            F.least(F.lit(1.0), kind.own_score + F.when(before.rlike(rf"\b(?:{kind.context})"), 0.3).otherwise(0.0)).alias("score"),
        )

    return F.filter(F.transform(spans, score), lambda span: span["score"] >= LEAST_SCORE)


def _meets(span: Column, spans: Column) -> Column:
    """True if the span overlaps one of `spans`, which are in order and do not overlap each other.

    Halves the range until only the last one that starts before the span's end is left.
    """

    def halve(state: Column, _: Column) -> Column:
        middle = F.floor((state["low"] + state["high"]) / 2).cast("int")
        before = spans[middle]["start"] < span["end"]
        some = state["low"] < state["high"]
        return F.struct(F.when(some & before, middle + 1).otherwise(state["low"]).alias("low"), F.when(some & ~before, middle).otherwise(state["high"]).alias("high"))

    steps = F.sequence(F.lit(0), F.length(F.bin(F.size(spans).cast("long"))))
    start = F.struct(F.lit(0).alias("low"), F.size(spans).alias("high"))
    return F.aggregate(steps, start, halve, lambda state: (state["low"] > 0) & (F.get(spans, state["low"] - 1)["end"] > span["start"]))


def find_personal_data(documents: DataFrame) -> DataFrame:
    """`documents` (with a column text) plus `spans`: an array of (kind, start, end, score).

    Positions count characters from 0, the end is exclusive. Spans are ordered by kind, in
    the order of BASE_KINDS and MORE_KINDS, then by start. Spans of the base kinds depend on
    the pattern and check alone and may overlap each other; the others appear only where no
    base span lies. A null text counts as empty; a column named spans is replaced.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    found = {f"_spans_{kind.name}": _spans(text, kind) for kind in BASE_KINDS + MORE_KINDS}
    columns = {kind: F.col(f"_spans_{kind.name}") for kind in BASE_KINDS + MORE_KINDS}
    some = reduce(Column.__or__, (F.size(x) > 0 for x in columns.values()))
    scored = {kind: _scored(F.col("_blocks"), spans, kind) for kind, spans in columns.items()}

    def is_free(span: Column) -> Column:
        return ~reduce(Column.__or__, (_meets(span, columns[kind]) for kind in BASE_KINDS))

    spans = F.concat(*(scored[kind] for kind in BASE_KINDS), *(F.filter(scored[kind], is_free) for kind in MORE_KINDS))
    return documents.withColumns(found).withColumn("_blocks", F.when(some, _blocks(text))).withColumn("spans", F.when(some, spans).otherwise(F.array().cast(_SCORED))).drop(*found, "_blocks")


def mask_personal_data(documents: DataFrame) -> DataFrame:
    """The documents with each span of personal data in text replaced by its kind, as in <email>.

    Overlapping spans are replaced together, under the kind of the first. A null text stays
    null; all other columns stay as they are.
    """
    found = find_personal_data(documents.withColumn("_kept", F.struct(*(F.col(f"`{c}`") for c in documents.columns))))
    ordered = F.array_sort(F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    # An empty span without a kind at the end brings the rest of the text.
    length = F.length("text")
    ends = F.array(F.struct(length.alias("start"), length.alias("end"), F.lit("").alias("kind")))

    def masked(blocks: Column) -> Column:
        def step(state: Column, span: Column) -> Column:
            name = F.when(span["kind"] != "", F.concat(F.lit("<"), span["kind"], F.lit(">"))).otherwise("")
            parts = F.array(_part(blocks, state["at"], span["start"]), name)
            return F.struct(
                F.greatest(state["at"], span["end"]).alias("at"),
                F.when(span["start"] < state["at"], state["made"]).otherwise(F.concat(state["made"], parts)).alias("made"),
            )

        return F.array_join(_running(F.concat(ordered, ends), "string", step), "")

    text = F.when(F.size("spans") > 0, _let(_blocks(F.col("text")), masked)).otherwise(F.col("text"))
    return found.withColumn("_text", text).select(*(F.col("_text").alias("text") if c == "text" else F.col("_kept")[c].alias(c) for c in documents.columns))

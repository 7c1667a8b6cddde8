"""Find personal data in texts with Spark's own functions.

Patterns propose spans. Checksums and number ranges confirm them: Luhn for payment cards, the
remainder by 97 for international bank account numbers. Words near a span raise its score, and that of
all spans in the same list or table.
E-mail and IP addresses, cards and phone numbers that pass their check are always reported; the
further kinds need a score of ``MIN_SCORE``.

The patterns never step back over characters once they have taken them, so long runs of letters or
digits cost time in proportion to their length.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.raw import read_table

MIN_SCORE = 0.5
#: Characters before and after a span in which context words count. Spans no further apart form a list and share them.
CONTEXT = 40
#: Matches that are placed together.
SLICE = 256


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def passes_luhn(match: Column) -> Column:
    """13 to 19 digits whose Luhn sum ends in 0."""
    digits = F.reverse(_digits(match))
    places = F.sequence(F.lit(1), F.length(digits))

    def worth(place: Column) -> Column:
        digit = F.substring(digits, place, F.lit(1)).cast("int")
        return F.when(place % 2 == 1, digit).when(digit > 4, 2 * digit - 9).otherwise(2 * digit)

    total = F.aggregate(places, F.lit(0), lambda acc, place: acc + worth(place))
    return F.when(F.length(digits).between(13, 19), total % 10 == 0).otherwise(False)


def passes_mod_97(match: Column) -> Column:
    """An account number whose digits, with its first four characters last and letters as 10 to 35, leave 1 of 97."""
    code = F.regexp_replace(match, " ", "")
    moved = F.concat(F.substring(code, 5, 40), F.substring(code, 1, 4))

    def step(acc: Column, place: Column) -> Column:
        letter = F.ascii(F.substring(moved, place, F.lit(1)))
        return F.when(letter < 58, (acc * 10 + letter - 48) % 97).otherwise((acc * 100 + letter - 55) % 97)

    rest = F.aggregate(F.sequence(F.lit(1), F.length(moved)), F.lit(0), step)
    return F.when(F.length(code).between(15, 34), rest == 1).otherwise(False)


#: Characters of an account number in each country that issues them.
IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST",
    26: "DZ IR IS TR",
    27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}


def _iban_pattern() -> str:
    """Numbers as long as their country has them, so that words after them are left alone; those of other countries up to 34."""
    known = [f"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}" for length, codes in IBAN_LENGTHS.items()]
    other = f"(?!{'|'.join(IBAN_LENGTHS.values()).replace(' ', '|')})[A-Z]{{2}}[0-9]{{2}}(?: ?[A-Z0-9]){{11,30}}"
    return f"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join([*known, other])})(?![A-Za-z0-9])"


@dataclass(frozen=True)
class Kind:
    """A kind of personal data: what proposes it, what confirms it, and how sure that makes."""

    name: str
    #: What a text must hold for the pattern to be tried.
    hint: str
    pattern: str
    check: object = None
    score: float = 1.0
    context: str | None = None


#: Always reported when the check passes.
BASE_KINDS = (
    Kind(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    Kind(
        "ip",
        r"[0-9]\.[0-9]",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        lambda m: m.rlike(r"^0*(25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])(\.0*(25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])){3}$"),
    ),
    Kind("card", "[0-9][ -]?[0-9][ -]?[0-9][ -]?[0-9][ -]?[0-9]", r"[0-9](?:[ -]?[0-9])++", passes_luhn),
    Kind("phone", r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]", lambda m: F.length(_digits(m)).between(9, 15)),
)
#: Reported when check and context words together reach the score.
SCORED_KINDS = (
    Kind(
        "iban",
        "[A-Z]{2}[0-9]{2}",
        _iban_pattern(),
        passes_mod_97,
        0.8,
        "iban|account|bank|konto|cuenta|compte",
    ),
    Kind(
        "national_id",
        "[0-9]{3}-[0-9]{2}-[0-9]{4}",
        r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])",
        None,
        0.3,
        "ssn|social|security|tax",
    ),
    # Keys, tokens and passwords: long runs with letters and at least three digits, named as such nearby.
    Kind(
        "secret",
        "[A-Za-z0-9+/_-]{16}",
        r"(?<![A-Za-z0-9+/_=-])(?=[0-9+/_-]*+[A-Za-z])(?=(?:[A-Za-z+/_-]*+[0-9]){3})[A-Za-z0-9+/_-]{16,}+={0,2}+",
        None,
        0.3,
        "token|secret|password|passwd|credentials?|(?:api|access|private|secret)[ _-]?key",
    ),
)


def _placed(text: Column, pattern: str) -> Column:
    """Array of the matches with ``start`` and ``end``, in code points, and the text right ``before`` and ``after`` them."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    # The text between matches gives their places, as running totals. They are worked out in slices,
    # as each step of an aggregate copies what it has gathered.
    between = F.split(text, pattern, -1)
    proposed = F.arrays_zip(matches.alias("match"), between.alias("gap"))
    row = "struct<start:int,end:int,match:string,before:string,lead:string>"

    def place(acc: Column, m: Column) -> Column:
        begin = acc["at"] + F.length(m["gap"])
        end = begin + F.coalesce(F.length(m["match"]), F.lit(0))
        before, lead = F.right(m["gap"], F.lit(CONTEXT)), F.left(m["gap"], F.lit(CONTEXT))
        found = F.struct(begin.alias("start"), end.alias("end"), m["match"].alias("match"), before.alias("before"), lead.alias("lead"))
        return F.struct(end.alias("at"), F.concat(acc["found"], F.array(found)).alias("found"))

    def place_slice(acc: Column, part: Column) -> Column:
        start = F.struct(acc["at"].alias("at"), F.array().cast(f"array<{row}>").alias("found"))
        placed = F.aggregate(part, start, place)
        return F.struct(placed["at"].alias("at"), F.concat(acc["found"], F.array(placed["found"])).alias("found"))

    def place_all(all_matches: Column) -> Column:
        parts = F.sequence(F.lit(1), F.size(all_matches), F.lit(SLICE))
        slices = F.transform(parts, lambda i: F.slice(all_matches, i, F.lit(SLICE)))
        start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<array<{row}>>").alias("found"))
        return F.flatten(F.aggregate(slices, start, place_slice, lambda acc: acc["found"]))

    def with_after(placed: Column) -> Column:
        # The last row has no match, only the text after the last one.
        return F.transform(
            F.slice(placed, F.lit(1), F.size(placed) - 1),
            lambda m, i: F.struct(m["start"], m["end"], m["match"], m["before"], F.get(placed, i + 1)["lead"].alias("after")),
        )

    # Arrays of one element hold the matches, so that they are not looked for again in every slice or row.
    return F.flatten(F.transform(F.transform(F.array(proposed), place_all), with_after))


def _spans(text: Column, kind: Kind) -> Column:
    """Array of ``(start, end)`` of the confirmed matches, in code points."""

    def confirmed(source: Column, offset: Column) -> Column:
        placed = _placed(source, kind.pattern)
        if kind.check:
            placed = F.filter(placed, lambda m: kind.check(m["match"]))
        return F.transform(placed, lambda m: F.struct((offset + m["start"]).alias("start"), (offset + m["end"]).alias("end")))

    def has_context(m: Column) -> Column:
        near = F.lower(F.concat(m["before"], m["match"], m["after"])).rlike(rf"\b({kind.context})\b")
        return F.lit(kind.score) + F.when(near, 0.3).otherwise(0.0) >= MIN_SCORE

    if kind.score < MIN_SCORE:
        lists = _placed(text, rf"{kind.pattern}(?:[\s\S]{{0,{CONTEXT}}}?{kind.pattern})*+")
        spans = F.flatten(F.transform(F.filter(lists, has_context), lambda m: confirmed(m["match"], m["start"])))
    else:
        spans = confirmed(text, F.lit(0))
    none = F.array().cast("array<struct<start:int,end:int>>")
    return F.when(text.rlike(kind.hint), spans).otherwise(none)


def _listed(kinds: tuple[Kind, ...]) -> Column:
    """``kind:start:end`` of all spans by kind, then start, joined by commas."""

    def named(name: str) -> Column:
        return F.transform(name, lambda span: F.concat_ws(":", F.lit(name), span["start"], span["end"]))

    return F.array_join(F.concat(*[named(k.name) for k in kinds]), ",")


def personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data in ``docs`` (``doc_id, text``), one array column ``(start, end)`` per kind.

    Offsets count code points, the end is exclusive. Null and empty texts have no spans.
    """
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", *[_spans(text, k).alias(k.name) for k in BASE_KINDS + SCORED_KINDS])


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Return ``doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans`` per row of ``docs``.

    ``base_sha256`` is the digest of the spans of the four base kinds, ``spans`` lists all spans.
    """
    counts = [F.size(k.name).cast("long").alias(f"n_{k.name}") for k in BASE_KINDS]
    return personal_data(docs).select(
        "doc_id", *counts, F.sha2(_listed(BASE_KINDS), 256).alias("base_sha256"), _listed(BASE_KINDS + SCORED_KINDS).alias("spans")
    )


def document_personal_data(spark: SparkSession, source: str) -> DataFrame:
    """Personal data in the ``documents`` table."""
    return personal_data_report(read_table(spark, source, "documents"))

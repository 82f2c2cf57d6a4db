"""Personal data in texts, with DataFrame functions only.

A regular expression proposes spans of each kind, checks on the digits (the
Luhn sum of card numbers, the remainder by 97 of bank accounts, the range of
address parts) confirm them, and words shortly before a span raise its score.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters before a span in which its context words count.
CONTEXT = 40
#: Characters that a match of any kind has at least.
SHORTEST = 4
#: Lengths that are added up together to find where matches start.
BLOCK = 128


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(value: Column) -> Column:
    """Whether every second digit from the right, doubled, and the others sum to a multiple of ten."""
    doubled = F.transform(
        F.split(F.reverse(digits(value)), ""), lambda digit, i: F.coalesce(digit.cast("int"), F.lit(0)) * (1 + i % 2)
    )
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d - F.when(d > 9, 9).otherwise(0)) % 10 == 0


def is_account(value: Column) -> Column:
    """Whether an account number, its first four characters moved to the end
    and letters read as 10 to 35, leaves 1 when divided by 97."""
    plain = F.regexp_replace(value, " ", "")
    moved = F.split(F.concat(F.substr(plain, F.lit(5)), F.substring(plain, 1, 4)), "")

    def step(rest: Column, c: Column) -> Column:
        letter = (rest * 100 + F.ascii(c) - 55) % 97
        return F.when(c == "", rest).when(c >= "A", letter).otherwise((rest * 10 + F.ascii(c) - 48) % 97)

    return F.length(plain).between(15, 34) & (F.aggregate(moved, F.lit(0), step) == 1)


def is_address(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda part: part.rlike("^0*(25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})$"))


#: Countries by the length of their account numbers.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "AO|CV|GW|LY|MZ|PT|ST", 26: "DZ|IR|IS|TR", 27: "BI|CF|CG|CM|DJ|FR|GA|GQ|GR|IT|KM|MC|MG|MR|SM|TD",
    28: "AL|AZ|BF|BJ|BY|CI|CY|DO|GT|HN|HU|LB|MA|ML|NE|NI|PL|SN|SV|TG",
    29: "BR|EG|PS|QA|UA", 30: "JO|KW|MU|YE", 31: "MT|SC", 32: "LC", 33: "RU",
}


def account_pattern() -> str:
    """Groups of four with single spaces or none: as many characters as the
    country's numbers have, so that a word after them stays out; for other
    countries and lengths all groups that follow."""
    ends = r"(?![A-Za-z0-9])"
    group = r"(?:\x20?[A-Z0-9]{4})"
    known = [
        rf"(?:{codes})[0-9]{{2}}{group}{{{length // 4 - 1}}}" + (rf"\x20?[A-Z0-9]{{{length % 4}}}" if length % 4 else "") + ends
        for length, codes in ACCOUNT_LENGTHS.items()
    ]
    other = rf"[A-Z]{{2}}[0-9]{{2}}{group}{{2,7}}(?:\x20?[A-Z0-9]{{1,3}})?{ends}"
    return rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join([*known, other])})"


@dataclass(frozen=True)
class Kind:
    """How one kind of personal data is found.

    ``pattern`` starts only where no earlier start could give the same match
    and takes all it can at once, so a long run of characters is read once.
    """

    name: str
    pattern: str
    confirm: Callable[[Column], Column]
    sign: str
    words: str
    score: float


KINDS = (
    Kind(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True), "@", "e-?mail|contact|write|address", 0.8,
    ),
    Kind(
        "ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", is_address, ".", r"\bip\b|host|server|address|login", 0.5,
    ),
    Kind(
        "card",
        # 16 to 19 digits that are a whole run of digits with single spaces or hyphens
        r"(?<![0-9][\x20-]?)[0-9](?:[\x20-]?[0-9]){15,18}+(?![\x20-]?[0-9])",
        passes_luhn, "", "card|visa|credit|debit|pay", 0.7,
    ),
    Kind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: F.length(digits(value)).between(8, 15), "+", "phone|tel|call|mobile|fax", 0.6,
    ),
    Kind(
        "account",
        account_pattern(),
        is_account, "", "iban|account|bank|transfer", 0.8,
    ),
)


def with_value(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` reads it."""
    return F.transform(F.array(value), body)[0]


def sums_before(lengths: Column) -> Column:
    """For each of ``lengths`` the sum of all before it: the sum of whole
    blocks, then of what its own block holds before it."""
    blocks = F.sequence(F.lit(0), F.floor(F.size(lengths) / BLOCK).cast("int"))
    totals = F.transform(blocks, lambda b: total(F.slice(lengths, b * BLOCK + 1, BLOCK)))

    def add(done: Column, block: Column) -> Column:
        return F.struct((done["at"] + block).alias("at"), F.concat(done["starts"], F.array(done["at"])).alias("starts"))

    none = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts"))
    return with_value(
        F.aggregate(totals, none, add)["starts"],
        lambda starts: F.transform(
            lengths,
            lambda _, i: F.get(starts, F.floor(i / BLOCK).cast("int"))
            + total(F.slice(lengths, i - i % BLOCK + 1, i % BLOCK)),
        ),
    )


def total(lengths: Column) -> Column:
    return F.aggregate(lengths, F.lit(0), lambda a, b: a + b)


def spans(text: Column, kind: Kind) -> Column:
    """Confirmed spans of ``kind``: name, start, end (exclusive) and score.

    Starts follow from the lengths of the matches and of what lies between,
    and context from their ends, so that no match reads the text again.
    """
    pattern = F.lit(kind.pattern)
    hits = F.zip_with(
        F.regexp_extract_all(text, pattern, F.lit(0)),
        F.split(text, kind.pattern, -1),
        lambda value, gap: F.struct(
            value.alias("value"),
            F.length(gap).alias("gap"),
            F.length(value).alias("length"),
            F.right(gap, F.lit(CONTEXT)).alias("before"),
            F.right(F.concat(gap, value), F.lit(CONTEXT)).alias("tail"),
        ),
    )

    def placed(hits: Column) -> Column:
        starts = with_value(F.transform(hits, lambda hit: hit["gap"] + hit["length"]), sums_before)
        return F.zip_with(hits, starts, lambda hit, at: hit.withField("start", at + hit["gap"]))

    def confirmed(hits: Column) -> Column:
        def scored(hit: Column, i: Column) -> Column:
            first = F.greatest(i - CONTEXT // SHORTEST, F.lit(0))
            earlier = F.array_join(F.transform(F.slice(hits, first + 1, i - first), lambda h: h["tail"]), "")
            before = F.lower(F.right(F.concat(earlier, hit["before"]), F.lit(CONTEXT)))
            score = F.lit(kind.score) + F.when(before.rlike(kind.words), 0.2).otherwise(0.0)
            span = F.struct(
                F.lit(kind.name).alias("kind"), hit["start"].alias("start"),
                (hit["start"] + hit["length"]).alias("end"), score.alias("score"),
            )
            return F.when(kind.confirm(hit["value"]), span)

        return F.filter(F.transform(hits, scored), lambda span: span.isNotNull())

    # The text after the last match has no value.
    found = with_value(F.filter(hits, lambda hit: hit["value"].isNotNull()), lambda some: with_value(placed(some), confirmed))
    empty = F.array().cast("array<struct<kind: string, start: int, end: int, score: double>>")
    return F.when(text.contains(kind.sign) & F.regexp_like(text, pattern), found).otherwise(empty)


def personal_data(docs: DataFrame) -> DataFrame:
    """``(doc_id, email, ip, card, phone, account)`` for each row of ``docs``:
    per kind the spans ``(kind, start, end, score)`` found in its text, which
    count characters, end exclusive.

    Matches of a kind are leftmost and do not overlap; one that fails its check
    is passed over whole. Every row has a result; null and empty texts hold nothing.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.select("doc_id", *[spans(F.col("text"), kind).alias(kind.name) for kind in KINDS])

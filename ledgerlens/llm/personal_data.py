"""Finds personal data in texts with Spark's own functions.

A regular expression proposes spans of each kind. Checksums and digit counts confirm them: Luhn for
payment cards, mod 97 for bank accounts. Words close by, such as "call" or "account", raise a span's
score. Kinds with a clear form stay whatever stands around them; phone numbers without a country code
look like many other numbers and need such a word.

Patterns are written so that the regular expression engine passes over a text once: repeated parts are
possessive, and a match may only start where its first run of characters does.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Score from which a span is reported, and what a word close by adds.
LEAST_SCORE, CONTEXT_SCORE = 0.5, 0.3
#: Characters before and behind a span in which such a word counts.
CONTEXT_BEFORE, CONTEXT_BEHIND = 40, 20
#: Running totals are taken in blocks, since each step copies the block so far.
TOTALS_BLOCK = 512

_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits ends in its Luhn check digit."""
    counted = F.split(F.reverse(digits), "")
    doubled = F.split(F.translate(F.reverse(digits), "0123456789", "0246813579"), "")
    sums = F.zip_with(counted, F.transform(doubled, lambda x, i: F.when(i % 2 == 1, x)), lambda a, b: F.coalesce(b, a).cast("int"))
    return F.aggregate(sums, F.lit(0), lambda total, x: total + x) % 10 == 0


def passes_mod_97(account: Column) -> Column:
    """Whether an international bank account number has the right check digits."""
    compact = F.replace(account, F.lit(" "), F.lit(""))
    moved = F.concat(F.substr(compact, F.lit(5)), F.left(compact, F.lit(4)))
    values = F.transform(F.split(moved, ""), lambda x: F.conv(x, 36, 10).cast("int"))
    return F.aggregate(values, F.lit(0), lambda rest, x: (rest * F.when(x > 9, 100).otherwise(10) + x) % 97) == 1


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    ``hint`` is found in every span and quick to look for, so most texts need no more. ``confirmed`` judges
    the text of a proposed span.
    """

    name: str
    hint: str
    pattern: str
    confirmed: Callable[[Column], Column]
    score: float
    context: str


def _digit_count(least: int, most: int) -> Callable[[Column], Column]:
    return lambda value: F.length(_digits(value)).between(least, most)


EMAIL = Kind(
    "email",
    "@",
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    lambda value: F.lit(True),
    0.9,
    "mail|contact|write|kontakt|correo",
)
IP_ADDRESS = Kind(
    "ip",
    r"[0-9]\.[0-9]",
    r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    lambda value: value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}\z"),
    0.6,
    r"\bip\b|address|host|server|login|adresse",
)
PAYMENT_CARD = Kind(
    "card",
    r"[0-9][0-9\x20-]{11}",
    r"[0-9](?:[\x20-]?[0-9])++",
    lambda value: _with(_digits(value), lambda digits: F.when(F.length(digits).between(13, 19), passes_luhn(digits)).otherwise(False)),
    0.7,
    r"\bcard|credit|visa|payment|karte|carte|tarjeta",
)
PHONE = Kind("phone", r"\+[0-9]", r"\+[0-9][\x20().0-9-]+[0-9]", _digit_count(9, 15), 0.7, r"phone|\btel|call|mobil|\bfax|llam|appel|anruf")
BANK_ACCOUNT = Kind(
    "iban",
    "[A-Z]{2}[0-9]{2}",
    r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
    passes_mod_97,
    0.8,
    r"\biban|account|bank|konto|compte|cuenta",
)
LOCAL_PHONE = Kind(
    "local_phone",
    r"[0-9]{3}[\x20.-][0-9]{4}",
    r"(?<![A-Za-z0-9+(.-])(?<![0-9)][\x20])(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}(?![\x20.-]?[0-9]|[A-Za-z])",
    _digit_count(10, 10),
    0.3,
    PHONE.context,
)
#: Kinds that are personal data by their form alone, in the order of reports, and the ones that follow them.
PLAIN_KINDS = (EMAIL, IP_ADDRESS, PAYMENT_CARD, PHONE)
KINDS = (*PLAIN_KINDS, BANK_ACCOUNT, LOCAL_PHONE)


def totals_before(values: Column) -> Column:
    """For each of an array of numbers the sum of those before it."""

    def totals(block: Column) -> Column:
        """All running totals, from 0 to the sum of the block."""
        start = F.array(F.lit(0).cast("long"))
        return F.aggregate(block, start, lambda done, x: F.concat(done, F.array(F.element_at(done, -1) + x)))

    def all_blocks(blocks: Column) -> Column:
        starts = totals(F.transform(blocks, lambda b: F.element_at(b, -1)))
        shifted = F.zip_with(blocks, F.slice(starts, 1, F.size(blocks)), lambda b, s: F.transform(F.slice(b, 1, F.size(b) - 1), lambda x: x + s))
        return F.flatten(shifted)

    number = F.ceil(F.size(values) / TOTALS_BLOCK).cast("int")
    blocks = F.transform(F.sequence(F.lit(1), number), lambda i: totals(F.slice(values, (i - 1) * TOTALS_BLOCK + 1, TOTALS_BLOCK)))
    return F.when(F.size(values) > 0, _with(blocks, all_blocks)).otherwise(F.array().cast("array<long>"))


SPAN = "array<struct<kind string, start long, end long, score double, value string>>"


def spans_of(text: Column, kind: Kind) -> Column:
    """Confirmed spans of one kind, in order: leftmost matches that do not overlap.

    A match that is not confirmed is left out, and nothing inside it is tried again.
    """

    def placed(found: Column) -> Column:
        # The text between the matches gives their places and the words close by.
        return _with(F.split(text, kind.pattern, -1), lambda gaps: scored(found, gaps))

    def scored(found: Column, gaps: Column) -> Column:
        before, behind = F.slice(gaps, 1, F.size(found)), F.slice(gaps, 2, F.size(found))
        steps = F.zip_with(before, found, lambda gap, value: (F.length(gap) + F.length(value)).cast("long"))
        matches = F.arrays_zip(totals_before(steps).alias("offset"), found.alias("value"), before.alias("before"), behind.alias("behind"))
        confirmed = F.filter(matches, lambda m: kind.confirmed(m["value"]))
        return F.filter(F.transform(confirmed, span), lambda s: s["score"] >= LEAST_SCORE)

    def span(match: Column) -> Column:
        start = match["offset"] + F.length(match["before"])
        near = F.concat_ws(" ", F.substring(match["before"], -CONTEXT_BEFORE, CONTEXT_BEFORE), F.left(match["behind"], F.lit(CONTEXT_BEHIND)))
        score = F.least(F.lit(1.0), F.lit(kind.score) + F.when(F.lower(near).rlike(kind.context), CONTEXT_SCORE).otherwise(0.0))
        return F.struct(
            F.lit(kind.name).alias("kind"),
            start.alias("start"),
            (start + F.length(match["value"])).alias("end"),
            F.round(score, 2).alias("score"),
            match["value"].alias("value"),
        )

    none = F.array().cast(SPAN)
    found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    return F.when(text.rlike(kind.hint), _with(found, lambda f: F.when(F.size(f) > 0, placed(f).cast(SPAN)).otherwise(none))).otherwise(none)


def find_personal_data(df: DataFrame, text: str = "text", kinds: Sequence[Kind] = KINDS, into: str = "personal_data") -> DataFrame:
    """``df`` with the spans of personal data in each whole text, by kind and then by place.

    Each span has its ``kind``, ``start`` and ``end`` (characters, end exclusive), ``score`` (0.5 to 1)
    and ``value``. Spans of different kinds may overlap. Null and empty texts have none. Rows keep their
    number, repeated ones too, and an empty table stays empty. An existing column ``into`` is replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    return df.withColumn(into, F.concat(*(spans_of(whole, kind) for kind in kinds)))

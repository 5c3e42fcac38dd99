"""Email and IPv4 addresses, card numbers and phone numbers, found by built-in expressions."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.llm.spans import find_all, let


class Identifier(NamedTuple):
    """A match of ``pattern`` counts if it ``is_valid``. Only texts with ``needs`` are searched."""

    kind: str
    needs: str
    pattern: str
    is_valid: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _has_valid_octets(address: Column) -> Column:
    return F.forall(F.split(address, r"\."), lambda part: part.try_cast("int") <= 255)


def _is_card_number(number: Column) -> Column:
    def passes_luhn(digits: Column) -> Column:
        def weighted(digit: Column, place: Column) -> Column:
            doubled = F.translate(digit, "0123456789", "0246813579")
            return F.when(place % 2 == 1, doubled).otherwise(digit).cast("int")

        terms = F.transform(
            F.regexp_extract_all(F.reverse(digits), F.lit("."), 0), weighted
        )
        total = F.aggregate(terms, F.lit(0), lambda total, term: total + term)
        return F.length(digits).between(12, 19) & (total % 10 == 0)

    return let(_extract_digits(number), passes_luhn)


# The possessive repeats and the look-behinds change no match. Without them a long run of letters or
# digits would take quadratic time, or overflow the stack of Java's matcher.
IDENTIFIERS = (
    Identifier(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda address: F.lit(True),
    ),
    Identifier(
        "ip", ".", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _has_valid_octets
    ),
    Identifier("card", "", r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    Identifier(
        "phone",
        "+",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda number: F.length(_extract_digits(number)).between(9, 15),
    ),
)


def find_identifier_spans(text: Column) -> Column:
    """All identifiers of a non-null text, by start and then in the order of ``IDENTIFIERS``.

    Each kind is searched on its own, so kinds may overlap. An invalid match is dropped whole.
    """

    def of_kind(order: int, identifier: Identifier) -> Column:
        kind, needs, pattern, is_valid = identifier
        valid = F.filter(
            find_all(text, pattern), lambda match: is_valid(match["value"])
        )
        placeholder = F.lit(f"[{kind.upper()}]")
        spans = F.transform(
            valid, lambda match: to_labelled_span(match, order, kind, placeholder)
        )
        return F.when(text.contains(needs), spans).otherwise(F.array())

    return F.sort_array(
        F.concat(*(of_kind(*numbered) for numbered in enumerate(IDENTIFIERS)))
    )


def to_labelled_span(
    match: Column, order: int, kind: str, replacement: Column
) -> Column:
    """A match as a span that sorts by its start and then by ``order``."""
    return F.struct(
        match["start"].alias("start"),
        F.lit(order).alias("order"),
        match["end"].alias("end"),
        F.lit(kind).alias("kind"),
        match["value"].alias("value"),
        replacement.alias("replacement"),
    )

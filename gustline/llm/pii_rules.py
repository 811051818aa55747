"""Format-based PII detection rules, defined as regular expressions and Spark SQL validation checks.

Quantifiers are possessive, and matches are anchored to the start of a character run. This finds the same matches
as the naive patterns, but in linear time and without recursion on very long runs of letters or digits.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class PiiRule:
    """Flags matches of `pattern` that pass `check` as PII of this `kind`. Every match contains a `hints` character."""

    kind: str
    pattern: str
    hints: str
    check: Callable[[Column], Column] = F.isnotnull


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ipv4_address(value: Column) -> Column:
    return value.rlike(
        r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(?:\.|$)){4}$"
    )


def _is_card_number(value: Column) -> Column:
    """Validate the Luhn checksum, which replaces every second digit from the right with the digit sum of its double."""
    digits = F.split(F.reverse(_extract_digits(value)), "")
    luhn_digits = F.transform(
        digits,
        lambda digit, index: F.when(
            index % 2 == 1, F.translate(digit, "0123456789", "0246813579")
        ).otherwise(digit),
    )
    checksum = F.aggregate(
        luhn_digits, F.lit(0), lambda acc, digit: acc + digit.cast("int")
    )
    return F.when(
        F.length(_extract_digits(value)).between(12, 19), checksum % 10 == 0
    ).otherwise(False)


def _is_phone_number(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"

BASE_RULES = (
    PiiRule(
        "email",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
    ),
    PiiRule(
        "ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", "0-9", _is_ipv4_address
    ),
    PiiRule("card", r"[0-9](?:[\x20-]?[0-9]){11,}+", "0-9", _is_card_number),
    PiiRule("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "+", _is_phone_number),
)

# Matches grouped digits, or six or more characters including a digit or "@". Context decides whether they are PII.
CANDIDATE_RULE = PiiRule(
    "identifier",
    r"(?<![\w@.+/-])(?:\(?[0-9][0-9 ().-]{4,30}[0-9](?![\w@/-])|(?=[A-Za-z_.+/-]*+[0-9@])[\w@+][\w@.+/-]{4,}\w)",
    "0-9@",
)

RULES = (*BASE_RULES, CANDIDATE_RULE)

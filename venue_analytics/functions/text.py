"""Text matching helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Surnames of test accounts contain one of these markers, in any case.
TEST_ACCOUNT_PATTERN = "тест|test"
# Ticket-name markers of the two named visit types: a full day and a season pass.
FULL_DAY_MARKER = "полный день"
SEASON_PASS_MARKER = "абонемент"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def matches(c: Column | str, pattern: str, ignore_case: bool = False) -> Column:
    """Unanchored regular-expression search.

    Case folding uses Unicode rules (``(?iu)``), which Cyrillic needs.
    """
    flags = "(?iu)" if ignore_case else ""
    return _col(c).rlike(flags + pattern)


def visit_type(ticket_name: Column | str) -> Column:
    """``full`` for full-day tickets, ``season`` for passes, otherwise ``hours``."""
    name = _col(ticket_name)
    return (F.when(F.coalesce(matches(name, FULL_DAY_MARKER, True), F.lit(False)), F.lit("full"))
            .when(F.coalesce(matches(name, SEASON_PASS_MARKER, True), F.lit(False)), F.lit("season"))
            .otherwise(F.lit("hours")))


def fold_payment_type(c: Column | str) -> Column:
    """Payment method folded to one spelling: white space trimmed, lower case."""
    return F.lower(F.regexp_replace(_col(c), r"^\s+|\s+$", ""))

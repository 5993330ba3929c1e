"""Strict parsing of raw document text into typed columns.

Partners send dates, quantities and prices as text. A value is accepted only in
its one canonical form, so a malformed value is caught instead of being guessed:

* dates: exactly ``YYYY-MM-DD`` and a real calendar date;
* whole numbers: an optional minus and ASCII digits, within the range of a long;
* money: an optional minus, digits, then optionally a point and 1 to 9 digits,
  within ``decimal(18,9)``.

Each parser returns NULL both for NULL input and for text that fails; use
:func:`fails` to tell the two apart. All are native expressions, so they stay in
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from edimatch.schemas import MONEY

# Accepted text forms: ISO date, whole number, decimal money with up to 9 decimals.
# \z is the very end of the text; $ would let a final line break pass.
DATE_TEXT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
WHOLE_NUMBER_TEXT = r"\A-?[0-9]+\z"
MONEY_TEXT = r"\A-?[0-9]+(\.[0-9]{1,9})?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c: Column | str) -> Column:
    c = _col(c)
    return F.when(c.rlike(DATE_TEXT), c.try_cast("date"))


def parse_long(c: Column | str) -> Column:
    c = _col(c)
    return F.when(c.rlike(WHOLE_NUMBER_TEXT), c.try_cast("long"))


def parse_money(c: Column | str) -> Column:
    c = _col(c)
    return F.when(c.rlike(MONEY_TEXT), c.try_cast(MONEY))


PARSERS = {"date": parse_date, "int": parse_long, "money": parse_money}


def parse(c: Column | str, kind: str) -> Column:
    """Parse text as ``kind`` ('date', 'int' or 'money')."""
    return PARSERS[kind](c)


def fails(c: Column | str, kind: str) -> Column:
    """True where a non-NULL value does not parse as ``kind``; never NULL."""
    c = _col(c)
    return c.isNotNull() & parse(c, kind).isNull()

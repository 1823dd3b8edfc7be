"""Strict parsing of the two date spellings found in the source files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month/day/two-digit-year text, month and day of one or two digits.
SHORT_DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}$"
# ISO yyyy-MM-dd text.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_short_date(c: Column | str) -> Column:
    """Date from ``M/d/yy`` text, the year meaning 20yy; anything else gives NULL.

    The pattern check rejects text the formatter would otherwise accept, such as
    a four-digit year or a zero-padded three-digit month; ``try_to_date`` turns
    impossible days into NULL instead of failing the job.
    """
    c = _col(c)
    return F.when(c.rlike(SHORT_DATE_PATTERN), F.try_to_date(c, "M/d/yy"))


def valid_short_date(c: Column | str) -> Column:
    """True when ``parse_short_date`` gives a date."""
    return parse_short_date(c).isNotNull()


def parse_iso_date(c: Column | str) -> Column:
    """Date from ``yyyy-MM-dd`` text; other text, impossible days and NULL give NULL."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))

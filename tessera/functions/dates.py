"""Birth-date parsing.

A date is ``month/day/year`` with a one- or two-digit month and day and a
four-digit year that together form a real calendar date (so ``2/30/1990`` is
rejected). Leading and trailing white space is ignored. Anything else is null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MDY = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def parse_mdy(text: Column) -> Column:
    """``DateType`` value of a month/day/year text, or null."""
    trimmed = F.regexp_replace(text, r"^\s+|\s+$", "")
    return F.when(trimmed.rlike(_MDY), F.try_to_date(trimmed, "M/d/yyyy"))


def age_in(birth_date: Column, as_of_year: int) -> Column:
    """Age in ``as_of_year`` by calendar year only (month and day ignored)."""
    return (F.lit(as_of_year) - F.year(birth_date)).cast("int")

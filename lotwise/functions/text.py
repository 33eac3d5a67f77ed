"""Column expressions for the text handling shared by the jobs.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation.  The traps they avoid: `trim` leaves newlines and other
Unicode white space, `regexp_replace` with `.` erases everything, `lpad` cuts
long IDs, and `cast` raises on bad text under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotwise.games import CURRENCY_WORD


def strip(col: Column | str) -> Column:
    """Remove Unicode white space at both ends, like Python's `str.strip()`."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def int_or_null(col: Column | str) -> Column:
    """Integer value of a text such as `07`; NULL for NULL or non-integer text."""
    c = F.col(col) if isinstance(col, str) else col
    # Only an optional sign and digits count as integer text; try_cast then
    # gives NULL instead of raising on overflow.
    return F.when(c.rlike(r"^\s*[+-]?[0-9]+\s*$"), F.trim(c).try_cast("int"))


def draw_key(col: Column | str) -> Column:
    """Draw ID as text, zero-padded to at least five digits and never cut."""
    c = F.col(col) if isinstance(col, str) else col
    return F.format_string("%05d", c)


def clean_amount(col: Column | str) -> Column:
    """Count or value text without `.` separators, the currency word and outer white space."""
    c = F.col(col) if isinstance(col, str) else col
    return strip(F.replace(F.replace(c, F.lit("."), F.lit("")), F.lit(CURRENCY_WORD), F.lit("")))


def is_digits(col: Column) -> Column:
    """True when the text is one or more ASCII digits (NULL counts as false)."""
    return F.coalesce(col.rlike(r"^[0-9]+$"), F.lit(False))


def day_month_year(col: Column | str) -> Column:
    """Date from `day/month/year` text with optional leading zeros; NULL if not a real date."""
    c = strip(F.col(col) if isinstance(col, str) else col)
    return F.when(c.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"), F.try_to_date(c, "d/M/yyyy"))

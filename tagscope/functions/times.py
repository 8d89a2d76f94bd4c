"""UTC date expressions for epoch seconds, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def utc_date(epoch_col: str) -> Column:
    return F.date_from_unix_date(
        F.floor(F.col(epoch_col) / SECONDS_PER_DAY).cast("int")
    )


def utc_year(epoch_col: str) -> Column:
    return F.year(utc_date(epoch_col))


def utc_month(epoch_col: str) -> Column:
    """Truncate to the first day of the month, which is cheaper to group by than a formatted string."""
    return F.trunc(utc_date(epoch_col), "month")


def month_label(month: Column | str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.format_string("%04d-%02d", F.year(month), F.month(month))


def year_label(year_col: str) -> Column:
    """Format a year as ``yyyy``, or as ``all`` for the null year of a grand total row."""
    return F.when(F.col(year_col).isNull(), "all").otherwise(
        F.format_string("%04d", year_col)
    )


def time_diff(end_col: str, start_col: str) -> Column:
    """Return the signed difference in seconds. Casts to long first because inferred 32-bit integers can overflow."""
    return F.col(end_col).cast("long") - F.col(start_col).cast("long")

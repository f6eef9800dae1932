"""UTC date helpers. They avoid timestamp conversions, so results do not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.functions.columns import ColumnOrName, as_column

SECONDS_PER_DAY = 86_400


def utc_date(epoch_s: ColumnOrName = "epoch_s") -> Column:
    """Convert Unix epoch seconds to a UTC date."""
    return F.date_from_unix_date(
        F.floor(as_column(epoch_s) / SECONDS_PER_DAY).cast("int")
    )


def month_label(date: ColumnOrName = "date_utc") -> Column:
    """Format a date as ``YYYY-MM``."""
    return F.substring_index(as_column(date).cast("string"), "-", 2)


def month_start(date: ColumnOrName = "date_utc") -> Column:
    """Truncate a date to its month. The result is cheaper to group by than the label and supports date arithmetic."""
    return F.trunc(date, "month")

"""Calendar parts of a timestamp taken in UTC, whatever the session time zone.

Spark's ``hour`` and ``date_trunc`` follow ``spark.sql.session.timeZone``; the
model's features and monthly reports must not, so these work from the
microseconds since the epoch with exact integer arithmetic.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_utc(ts) -> Column:
    """Hour of day 0-23 in UTC; null for a null timestamp."""
    micros = F.unix_micros(_col(ts))
    return (F.pmod(micros, F.lit(_MICROS_PER_DAY)) / F.lit(_MICROS_PER_HOUR)).cast("int")


def time_of_day(hour) -> Column:
    """Six-hour bucket of an hour: 0 night, 1 morning, 2 afternoon, 3 evening."""
    return (_col(hour) / F.lit(6)).cast("int")


def utc_date(ts) -> Column:
    """Calendar date of a timestamp in UTC."""
    micros = F.unix_micros(_col(ts))
    days = ((micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def month_utc(ts) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_date(ts), "month")

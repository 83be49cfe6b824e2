"""Time parsing and calendar parts.

All calendar values are computed from the UTC instant with arithmetic on
microseconds, so results do not depend on the session time zone.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ISO-8601 date-time accepted by the model: 'T' or one space before the time,
# whole seconds with up to six fraction digits, then 'Z', an offset or nothing.
# \z anchors at the very end: '$' would also accept a final line break.
ISO_DATE_TIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?\z"
_HAS_ZONE = r"(Z|[+-]\d{2}:\d{2})\z"

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 86_400_000_000


def parse_iso_timestamp(text: Column) -> Column:
    """Parse ISO-8601 text to a TIMESTAMP; text without an offset is UTC.

    Anything else, including impossible dates such as 31 February, bare
    epoch digits and empty text, gives NULL instead of failing the job.
    """
    zoned = F.when(text.rlike(_HAS_ZONE), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(ISO_DATE_TIME), zoned.try_cast("timestamp"))


def _whole(ts: Column, micros: int) -> Column:
    """Number of whole units of ``micros`` since 1970, rounded down, in integers: doubles are too coarse for far years."""
    instant = F.unix_micros(ts)
    return F.call_function("div", instant - F.pmod(instant, F.lit(micros)), F.lit(micros))


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(_whole(ts, _MICROS_PER_DAY).cast("int"))


def utc_hour(ts: Column) -> Column:
    """Hour of day, 0 to 23, of an instant in UTC."""
    return F.pmod(_whole(ts, _MICROS_PER_HOUR), F.lit(24)).cast("int")


def utc_hour_start(ts: Column) -> Column:
    """The instant truncated to the start of its UTC clock hour."""
    return F.timestamp_micros(_whole(ts, _MICROS_PER_HOUR) * _MICROS_PER_HOUR)


def day_of_week(date: Column) -> Column:
    """1 = Sunday to 7 = Saturday."""
    return F.dayofweek(date)


def week_start(date: Column) -> Column:
    """The Monday on or before a date."""
    return F.date_sub(date, F.pmod(F.dayofweek(date) + 5, F.lit(7)))


def calendar_parts(df: DataFrame, date_col: str) -> DataFrame:
    """Add year, month, day, day_of_week (1 = Sunday) and ISO week_of_year.

    year stays the calendar year, so 2024-12-30 is year 2024, week 1.
    """
    d = F.col(date_col)
    return df.withColumns(
        {
            "year": F.year(d),
            "month": F.month(d),
            "day": F.dayofmonth(d),
            "day_of_week": F.dayofweek(d),
            "week_of_year": F.weekofyear(d),
        }
    )

"""Column expressions for crawl timestamps in epoch seconds, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = 3600
DAY = 86400

_HOUR_MINUTE = "(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_RFC_3339 = rf"\A[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T{_HOUR_MINUTE}:[0-5][0-9](?:\.[0-9]+)?(?:Z|[+-]{_HOUR_MINUTE})\z"


def parse_crawl_date(text: Column) -> Column:
    """Parse an RFC 3339 timestamp to epoch seconds, truncating fractional seconds. Return null if it is invalid.

    The value is computed manually because Spark's parser accepts looser formats and rejects offsets over 18 hours.
    """

    def parse_two_digits(start: int) -> Column:
        return F.substring(text, start, 2).try_cast("long")

    days = F.unix_date(F.substring(text, 1, 10).try_cast("date")).cast("long")
    sign = F.when(F.substring(text, -6, 1) == "-", -1).otherwise(1)
    offset = F.when(text.endswith("Z"), 0).otherwise(
        sign * (parse_two_digits(-5) * HOUR + parse_two_digits(-2) * 60)
    )
    return F.when(
        text.rlike(_RFC_3339),
        days * DAY
        + parse_two_digits(12) * HOUR
        + parse_two_digits(15) * 60
        + parse_two_digits(18)
        - offset,
    )


def period_start(epoch_seconds: Column, period_seconds: int) -> Column:
    """Round ``epoch_seconds`` down to the start of its fixed-length, epoch-aligned period."""
    return epoch_seconds - F.pmod(epoch_seconds, F.lit(period_seconds))


def utc_year(epoch_seconds: Column) -> Column:
    """Return the UTC calendar year of a timestamp in epoch seconds."""
    return F.year(F.date_from_unix_date(F.floor(epoch_seconds / DAY).cast("int")))

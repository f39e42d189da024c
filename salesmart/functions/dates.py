"""Date parsing and spreadsheet day serials as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart.functions._cols import as_col

# Day/month/year text as landed: 1-2 digit day, 1-2 digit month, 4-digit year, nothing else.
DMY_REGEX = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
DMY_FORMAT = "d/M/yyyy"


def parse_dmy(col, fmt: str = DMY_FORMAT, regex: str = DMY_REGEX) -> Column:
    """Parse ``d/M/yyyy`` text to a date; anything else, or an impossible date, gives NULL.

    The regular expression guards the shape (no spaces, times or two-digit
    years) and ``try_to_date`` rejects dates that do not exist (``31/2/2017``).
    ``01/02/2017`` is 1 February 2017.
    """
    c = as_col(col)
    return F.when(c.rlike(regex), F.try_to_date(c, fmt))


def dmy_year(col) -> Column:
    """Calendar year of :func:`parse_dmy`, NULL with it."""
    return F.year(parse_dmy(col))


def is_valid_dmy(col) -> Column:
    """True when the text parses as a real ``d/M/yyyy`` date (NULL text is not valid)."""
    return parse_dmy(col).isNotNull()


def utc_date(ts) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    micros = F.unix_micros(as_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))


# Spreadsheet epochs: the 1900 system counts from 1899-12-31 (and treats 1900
# as a leap year, so serials from 60 on lose one day); the 1904 system counts
# from 1904-01-01.
EPOCH_1900 = "1899-12-31"
EPOCH_1900_SHIFTED = "1899-12-30"
EPOCH_1904 = "1904-01-01"
MILLIS_PER_DAY = 86_400_000


def is_serial(serial) -> Column:
    """Whether a number is a day serial of the years 1 to 9999."""
    return as_col(serial).between(-693_000, 2_958_466)


def serial_to_timestamp(serial, date_1904) -> Column:
    """Spreadsheet day serial to a ``timestamp_ntz``, to the millisecond.

    1900 system: serial 1 is 1900-01-01; 59 and 60 are both 1900-02-28 and 61
    is 1900-03-01; serials below 1 fall on 1899-12-30. 1904 system: serial 0
    is 1904-01-01. The fraction is the time of day, rounded to the millisecond.
    """
    s = as_col(serial).cast("double")
    flag = as_col(date_1904)
    epoch = (
        F.when(flag, F.lit(EPOCH_1904))
        .when((s >= 60) | (s < 1), F.lit(EPOCH_1900_SHIFTED))
        .otherwise(F.lit(EPOCH_1900))
    )
    base = epoch.cast("timestamp_ntz")
    millis = F.round(s * MILLIS_PER_DAY).cast("long")
    days = F.floor(millis / MILLIS_PER_DAY)
    rest = millis - days * MILLIS_PER_DAY
    stamp = F.timestamp_add("DAY", days, base)
    return F.when(s.isNotNull() & ~F.isnan(s), F.timestamp_add("MILLISECOND", rest, stamp))

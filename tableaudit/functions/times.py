"""UTC date and timestamp helpers. All expressions are independent of the session time zone."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql.types import StructField, TimestampNTZType, TimestampType

from tableaudit.functions.fields import is_integer
from tableaudit.functions.sql import literal, quote

EPOCH = datetime(1970, 1, 1)

_MILLISECOND = timedelta(milliseconds=1)
_VALID_MILLIS_RANGE = f"{(datetime.min - EPOCH) // _MILLISECOND} AND {(datetime.max - EPOCH) // _MILLISECOND}"


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def midnight(day: date) -> datetime:
    return datetime(day.year, day.month, day.day)


def epoch_millis(day: date) -> int:
    """Return the start of a UTC day in epoch milliseconds."""
    return (midnight(day) - EPOCH) // _MILLISECOND


def date_range(start_date: date, end_date: date) -> list[date]:
    """Return all dates from `start_date` to `end_date`, inclusive."""
    return [
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ]


def from_epoch_micros(micros: str) -> str:
    return f"timestampadd(MICROSECOND, {micros}, {literal(EPOCH)})"


def from_epoch_millis(millis: str) -> str:
    """Convert epoch milliseconds to a timestamp, or null if outside the years 1 to 9999."""
    return f"IF({millis} BETWEEN {_VALID_MILLIS_RANGE}, {from_epoch_micros(f'{millis} * 1000L')}, NULL)"


def to_epoch_micros(field: StructField) -> str:
    """Convert a date, timestamp, string or integer (epoch milliseconds) column to epoch microseconds."""
    column = quote(field.name)
    if is_integer(field):
        return f"IF({column} BETWEEN {_VALID_MILLIS_RANGE}, {column} * 1000L, NULL)"
    if isinstance(field.dataType, TimestampType):
        return f"unix_micros({column})"
    return f"((try_cast({column} AS timestamp_ntz) - {literal(EPOCH)}) DIV INTERVAL '0.000001' SECOND)"


def to_utc_date(field: StructField) -> str:
    """Convert a date, timestamp, string or integer (epoch milliseconds) column to a UTC date."""
    column = quote(field.name)
    if is_integer(field):
        return f"date({from_epoch_millis(column)})"
    if isinstance(field.dataType, TimestampType):
        return f"date({from_epoch_micros(f'unix_micros({column})')})"
    return f"try_cast({column} AS date)"


def within_days(field: StructField, start_date: date, end_date: date) -> str:
    """Build an inclusive range filter for `to_utc_date(field)`, on the raw column where possible for pushdown."""
    column = quote(field.name)
    bounds = (start_date, end_date + timedelta(days=1))
    if is_integer(field):
        start, end = (literal(epoch_millis(day)) for day in bounds)
    elif isinstance(field.dataType, TimestampType):
        start, end = (f"TIMESTAMP_LTZ'{day} 00:00:00Z'" for day in bounds)
    elif isinstance(field.dataType, TimestampNTZType):
        start, end = (literal(midnight(day)) for day in bounds)
    else:
        column, (start, end) = to_utc_date(field), map(literal, bounds)
    return f"({column} >= {start} AND {column} < {end})"

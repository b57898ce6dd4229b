"""UTC date and timestamp expressions, independent of the session time zone."""

from datetime import date

from gaugehouse.functions.literals import date_literal, text_literal

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND

_DATE_PREFIX_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def to_day(text: str) -> str:
    """Parse the first ten characters as a YYYY-MM-DD date, or return null if invalid."""
    parsed_date = f"try_cast(left({text}, 10) AS DATE)"
    return f"IF({text} RLIKE {text_literal(_DATE_PREFIX_PATTERN)}, {parsed_date}, NULL)"


def time_bucket(timestamp: str, bucket_micros: int) -> str:
    """Return the index of the timestamp's fixed-width bucket, counted from the Unix epoch."""
    micros = f"unix_micros({timestamp})"
    return f"(({micros} - pmod({micros}, {bucket_micros}L)) DIV {bucket_micros}L)"


def utc_date(timestamp: str) -> str:
    """Return the UTC calendar date of a timestamp."""
    return f"date_from_unix_date(CAST({time_bucket(timestamp, MICROS_PER_DAY)} AS INT))"


def utc_instant(timestamp_ntz: str) -> str:
    """Convert a TIMESTAMP_NTZ to a TIMESTAMP_LTZ, interpreting it as UTC."""
    since_epoch = f"CAST({timestamp_ntz} - TIMESTAMP_NTZ '1970-01-01 00:00:00' AS INTERVAL SECOND)"
    return f"timestamp_seconds(CAST({since_epoch} AS DECIMAL(20, 6)))"


def daily_instants(start: str, end: str) -> str:
    """Return an array with at least one timestamp per UTC date from `start` to `end`, inclusive."""
    return f"sequence({start}, {end}, INTERVAL 12 HOURS) || array({end})"


def month_start(day: str) -> str:
    """Truncate a date to the first day of its month."""
    return f"trunc({day}, 'month')"


def day_or_today(day: date | None) -> str:
    """Return `day` as a literal, defaulting to the current UTC date at evaluation time."""
    return date_literal(day) if day else utc_date("current_timestamp()")

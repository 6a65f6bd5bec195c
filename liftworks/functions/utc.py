"""Calendar arithmetic and timestamp parsing in UTC, regardless of the session time zone."""

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
MICROS_PER_SECOND = 1_000_000

# A date with an optional time of day, which may end in Z or a UTC offset.
_CLOCK = r"(?:[01]\d|2[0-3]):[0-5]\d"
_ISO_PATTERN = rf"\A(?!0000)\d{{4}}-\d\d-\d\d(?:[T ]{_CLOCK}(?::[0-5]\d(?:\.\d+)?)?(?:Z|[+-]{_CLOCK})?)?\z"

# Epoch values above the maximum are treated as milliseconds. The minimum is the start of year 1.
_MAX_EPOCH_SECONDS = 20_000_000_000
_MIN_EPOCH_SECONDS = -62_135_596_800


def period_number(timestamp: str, seconds: int) -> str:
    """Return the index of the epoch-aligned period of length ``seconds`` containing a timestamp."""
    return f"floor(unix_seconds({timestamp}) / {seconds})"


def utc_date(timestamp: str) -> str:
    """Return the timestamp's date in UTC."""
    return f"date_from_unix_date(int({period_number(timestamp, SECONDS_PER_DAY)}))"


def utc_hour(timestamp: str) -> str:
    """Truncate the timestamp to the start of its UTC hour."""
    return f"timestamp_seconds({period_number(timestamp, SECONDS_PER_HOUR)} * {SECONDS_PER_HOUR})"


def utc_week(timestamp: str) -> str:
    """Return the Monday that starts the timestamp's UTC week."""
    return f"trunc({utc_date(timestamp)}, 'week')"


def micros_between(start: str, end: str) -> str:
    """Return the elapsed microseconds from ``start`` to ``end``."""
    return f"(unix_micros({end}) - unix_micros({start}))"


def within_seconds(start: str, end: str, seconds: int) -> str:
    """Check whether ``end`` is at most ``seconds`` after ``start``."""
    return f"({micros_between(start, end)} <= {seconds * MICROS_PER_SECOND})"


def parse_iso(value: str) -> str:
    """Parse ``YYYY-MM-DD[(T| )HH:MM[:SS[.fraction]][Z|(+|-)HH:MM]]`` as a timestamp.

    Returns null for invalid input. Values without a time zone are treated as UTC. The offset is
    applied manually because Spark only supports offsets of up to 18 hours.
    """
    has_offset = f"(length({value}) > 16 AND substr({value}, -6, 1) IN ('+', '-'))"
    local = f"if({has_offset}, left({value}, length({value}) - 6), trim(TRAILING 'Z' FROM {value}))"
    padded = f"concat({local}, substr('0000-00-00T00:00:00', length({local}) + 1), 'Z')"
    hours, minutes = (
        f"try_cast(substr({value}, {start}, 2) AS int)" for start in (-5, -2)
    )
    sign = f"if(substr({value}, -6, 1) = '-', -1, 1)"
    offset_minutes = f"if({has_offset}, {sign} * ({hours} * 60 + {minutes}), 0)"
    micros = f"unix_micros(try_cast({padded} AS timestamp_ltz)) - {offset_minutes} * 60000000L"
    return f"if({value} RLIKE r'{_ISO_PATTERN}', timestamp_micros({micros}), NULL)"


def parse_epoch(value: str) -> str:
    """Convert decimal epoch seconds or milliseconds to a timestamp; null if out of range."""
    scale = f"if({value} > {_MAX_EPOCH_SECONDS}, 1000, {MICROS_PER_SECOND})"
    micros = f"try_cast(round({value} * {scale}) AS bigint)"
    return f"if({value} >= {_MIN_EPOCH_SECONDS}, timestamp_micros({micros}), NULL)"

"""UTC date and timestamp expressions that are independent of the session time zone."""

HOUR = 3600
DAY = 24 * HOUR


def floor_timestamp(timestamp: str, seconds: int) -> str:
    """Round ``timestamp`` down to a multiple of ``seconds`` since the epoch."""
    return f"timestamp_micros(unix_micros({timestamp}) - pmod(unix_micros({timestamp}), {seconds * 1_000_000}L))"


def add_seconds(timestamp: str, seconds: int | str) -> str:
    """Add a whole number of seconds to ``timestamp``."""
    return f"timestamp_micros(unix_micros({timestamp}) + ({seconds}) * 1000000L)"


def seconds_between(start: str, end: str) -> str:
    """Return the elapsed time in fractional seconds."""
    return f"(unix_micros({end}) - unix_micros({start})) / 1e6D"


def to_utc_date(timestamp: str) -> str:
    """Return the UTC date of ``timestamp``."""
    return f"date_from_unix_date(int(unix_seconds({floor_timestamp(timestamp, DAY)}) div {DAY}))"


def format_utc_timestamp(timestamp: str) -> str:
    """Format ``timestamp`` in UTC with second precision, e.g. ``2026-03-02 17:05:09``."""
    return f"string(TIMESTAMP_NTZ'1970-01-01 00:00:00' + make_dt_interval(0, 0, 0, unix_seconds({timestamp})))"

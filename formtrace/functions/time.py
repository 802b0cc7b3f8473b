"""Convert between ISO-8601 strings and epoch milliseconds, regardless of the session time zone."""

DAY_MS = 86_400_000

# Date, time to the second, optional fraction, then Z or a signed offset.
_ISO_TIMESTAMP_PATTERN = (
    r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)\z"
)
# Separators in the most common format, 2025-03-04T10:00:07.25Z, keyed by position.
_ISO_SEPARATOR_POSITIONS = {5: "-", 11: "T", 20: ".", -1: "Z"}


def epoch_ms(text: str) -> str:
    """Parse a timestamp to epoch milliseconds, floored; null if it is invalid or has no time zone.

    The cast rejects invalid dates and times, and the regex rejects lenient formats that the cast
    would accept. The expected separators plus a digit before the Z already rule out those formats,
    so nearly all rows skip the expensive regex.
    """

    def byte_at(position: int) -> str:
        return f"substring(binary({text}), {position}, 1)"

    fast_checks = [
        f"{byte_at(position)} = binary('{sep}')"
        for position, sep in _ISO_SEPARATOR_POSITIONS.items()
    ]
    fast_checks += [f"{byte_at(-2)} >= binary('0')", f"{byte_at(-2)} <= binary('9')"]
    is_well_formed = (
        f"{' AND '.join(fast_checks)} OR {text} RLIKE r'{_ISO_TIMESTAMP_PATTERN}'"
    )
    return f"IF({is_well_formed}, unix_millis(try_cast({text} AS TIMESTAMP)), NULL)"


def utc_date(ts: str) -> str:
    """Convert epoch milliseconds to a UTC date."""
    return f"date_from_unix_date(CAST(floor({ts} / {DAY_MS}) AS INT))"


def iso_time(ts: str) -> str:
    """Format as ISO-8601 UTC with exactly three fractional digits, so strings sort by time."""
    timestamp = f"timestampadd(MILLISECOND, {ts}, TIMESTAMP_NTZ '1970-01-01 00:00:00')"
    return rf"date_format({timestamp}, 'yyyy-MM-dd\'T\'HH:mm:ss.SSS\'Z\'')"

"""Dates: ISO 8601 and epoch milliseconds in, epoch milliseconds and ISO text out.

All formatting is done on the UTC wall-clock time, whatever the session
time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"
ISO_DATE_TIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)$"

# Units of a lifetime such as "12h" and their length in microseconds.
TTL_UNITS = {"ms": 1_000, "s": 1_000_000, "m": 60_000_000, "h": 3_600_000_000,
             "d": 86_400_000_000, "w": 604_800_000_000}
TTL_PATTERN = r"^(\d+)(ms|s|m|h|d|w)$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso(s) -> Column:
    """Timestamp of an ISO 8601 date (midnight UTC) or date-time with ``Z`` or an offset; else null."""
    s = _col(s)
    with_seconds = F.regexp_replace(s, r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2})(Z|[+-])", "$1:00$2")
    return (F.when(s.rlike(ISO_DATE), F.concat(s, F.lit("T00:00:00Z")).try_cast("timestamp"))
            .when(s.rlike(ISO_DATE_TIME), with_seconds.try_cast("timestamp")))


def is_iso(s) -> Column:
    return parse_iso(s).isNotNull()


def utc_format(ts, fmt: str) -> Column:
    """Format the UTC wall-clock time of a timestamp."""
    return F.date_format(F.to_utc_timestamp(_col(ts), F.current_timezone()), fmt)


def java_date_pattern(fmt: str) -> str:
    """Date pattern for Spark; ``YYYY`` (week year) is read as the calendar year ``yyyy``."""
    return fmt.replace("YYYY", "yyyy").replace("YY", "yy")


def epoch_millis(ts) -> Column:
    return F.unix_millis(_col(ts))


def iso_millis(ts) -> Column:
    """``yyyy-MM-ddTHH:mm:ss``, then ``.SSS`` only when the milliseconds are not zero, then ``Z``."""
    ts = _col(ts)
    base = utc_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    ms = utc_format(ts, "SSS")
    return F.when(ts.isNotNull(), F.concat(base, F.when(ms != "000", F.concat(F.lit("."), ms)).otherwise(""), F.lit("Z")))


def ttl_micros(ttl) -> Column:
    """Lifetime in microseconds, or null when the text is not a whole number and one unit."""
    ttl = _col(ttl)
    n = F.regexp_extract(ttl, TTL_PATTERN, 1).try_cast("bigint")
    unit = F.regexp_extract(ttl, TTL_PATTERN, 2)
    size = F.coalesce(*[F.when(unit == u, F.lit(m)) for u, m in TTL_UNITS.items()])
    return F.when(ttl.rlike(TTL_PATTERN), F.try_multiply(n, size))


def valid_ttl(ttl) -> Column:
    ttl = _col(ttl)
    return ttl.isNull() | ttl_micros(ttl).isNotNull()


def add_micros(ts, micros) -> Column:
    return F.timestamp_micros(F.try_add(F.unix_micros(_col(ts)), _col(micros)))

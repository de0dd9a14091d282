"""Time parsing and zone-independent time arithmetic.

Capture archives store the enqueue time as text such as ``3/4/2026 2:05:09 PM``
(month first, 12-hour clock, UTC). Spark's own pattern parser is lenient about
case and field widths, so a regular expression first checks the exact layout and
the pattern parser then rejects impossible dates (30 February, hour 13, ...).
Every function here gives the same result in any session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Layout of capture enqueue times: one- or two-digit month, day and hour, two-digit
# minutes and seconds, a four-digit year and an upper-case AM/PM marker.
CAPTURE_TIME_LAYOUT = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}:[0-9]{2} (AM|PM)$"
CAPTURE_TIME_PATTERN = "M/d/yyyy h:mm:ss a X"

# ISO 8601 UTC date-time: T or a space between date and time, an optional fraction
# and an optional Z or +00:00 suffix.
ISO_UTC_LAYOUT = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|\+00:00)?$"
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def capture_time(text) -> Column:
    """Parse capture enqueue-time text as a UTC TIMESTAMP; null when it is not strictly valid."""
    t = _col(text)
    parsed = F.try_to_timestamp(F.concat(t, F.lit(" Z")), F.lit(CAPTURE_TIME_PATTERN))
    return F.when(t.rlike(CAPTURE_TIME_LAYOUT), parsed)


def iso_utc_time(text) -> Column:
    """Parse ISO 8601 UTC text (``T`` or space, optional fraction, ``Z``/``+00:00``) as TIMESTAMP."""
    t = _col(text)
    core = F.regexp_replace(t, r"(Z|\+00:00)$", "")
    normalized = F.concat(F.regexp_replace(core, " ", "T"), F.lit("Z"))
    return F.when(t.rlike(ISO_UTC_LAYOUT), normalized.try_cast("timestamp"))


def epoch_millis(ts) -> Column:
    """Milliseconds since the epoch of a TIMESTAMP (zone independent)."""
    return F.unix_millis(_col(ts))


def utc_date(ts) -> Column:
    """The UTC calendar date of a TIMESTAMP, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))


def utc_timestamp(year, month, day, hour, minute) -> Column:
    """A TIMESTAMP from UTC calendar fields."""
    return F.make_timestamp(
        _col(year), _col(month), _col(day), _col(hour), _col(minute), F.lit(0), F.lit("UTC")
    )

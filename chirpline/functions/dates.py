"""Feed dates to epoch milliseconds.

RSS dates are RFC 822 (``Sat, 01 Dec 2018 16:15:00 GMT``, ``... -0500``);
Atom dates are ISO 8601 (``2018-12-01T16:15:00Z``, with fractional seconds or
an offset such as ``+02:00``).  Spark's datetime patterns reject a weekday
field while parsing, so the weekday is removed first, and zone names are
rewritten as offsets so that one pattern covers both forms.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns tried in order after normalization, day-month-year first.
RFC822_PATTERNS = (
    "d MMM yyyy HH:mm:ss Z",
    "d MMM yyyy HH:mm Z",
    "d MMM yy HH:mm:ss Z",
)
ISO8601 = r"^\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d:?\d\d)$"
# Zone names written in feeds and their offsets.
ZONE_OFFSETS = {
    "GMT": "+0000", "UT": "+0000", "UTC": "+0000", "Z": "+0000",
    "EST": "-0500", "EDT": "-0400", "CST": "-0600", "CDT": "-0500",
    "MST": "-0700", "MDT": "-0600", "PST": "-0800", "PDT": "-0700",
}


def _rfc822(c: Column) -> Column:
    s = F.regexp_replace(F.trim(c), r"^[A-Za-z]{3,9},\s*", "")
    s = F.regexp_replace(s, r"\s+", " ")
    for name, offset in ZONE_OFFSETS.items():
        s = F.regexp_replace(s, rf" {name}$", f" {offset}")
    return F.coalesce(*[F.try_to_timestamp(s, F.lit(p)) for p in RFC822_PATTERNS])


def _iso8601(c: Column) -> Column:
    """Only a full date and time with a zone; a bare ``12:30`` or ``2018`` is no date."""
    return F.when(F.trim(c).rlike(ISO8601), F.try_to_timestamp(F.trim(c)))


def feed_millis(c: Column | str) -> Column:
    """Epoch millis of an RSS or Atom date; NULL when missing or unreadable."""
    c = F.col(c) if isinstance(c, str) else c
    ts = F.coalesce(_iso8601(c), _rfc822(c))
    return F.unix_millis(ts)


def entry_millis(date: Column | str, fetched_ms: Column | str) -> Column:
    """Date in millis, or the fetch time when the date is missing or unreadable."""
    fetched = F.col(fetched_ms) if isinstance(fetched_ms, str) else fetched_ms
    return F.coalesce(feed_millis(date), fetched)

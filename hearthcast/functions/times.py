"""Instants, local wall-clock times and local days.

Instants are kept as UTC ``TIMESTAMP`` values. Local quantities are derived
from the offset of a site's zone at each instant, by microsecond arithmetic,
so they do not depend on the session time zone and handle zones with
fractional offsets and days of 23 or 25 hours.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000

# The service's default zone, used when a site has none on record.
DEFAULT_ZONE = "Europe/Brussels"

# ISO 8601 instant with a numeric or Z offset, optional fraction up to microseconds.
ISO_INSTANT_TEXT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})\z"

# Local time with an offset as a CSV writer prints it: space (or T) separator.
HISTORY_TIME_TEXT = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?[+-]\d{2}:\d{2}$"
HISTORY_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]XXX"

# Wall-clock time of the weather API: minutes, optional seconds, no zone.
WALL_CLOCK_TEXT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2})?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _with_value(value: Column, result: Callable[[Column], Column]) -> Column:
    """``result`` of ``value``, which is worked out once however often ``result`` uses it."""
    return F.get(F.transform(F.array(value), result), F.lit(0))


def site_zone(tz) -> Column:
    """A site's zone, the default zone when it has none."""
    return F.coalesce(_col(tz), F.lit(DEFAULT_ZONE))


def parse_instant(text) -> Column:
    """ISO 8601 text with an offset to an instant; anything else is null."""
    text = _col(text)
    return F.when(text.rlike(ISO_INSTANT_TEXT), text.try_cast("timestamp"))


def parse_history_time(text) -> Column:
    """Stored history time (local time with offset) to an instant; blank or junk is null."""
    text = _col(text)
    normal = F.regexp_replace(text, "T", " ")
    return F.when(text.rlike(HISTORY_TIME_TEXT),
                  F.try_to_timestamp(normal, F.lit(HISTORY_TIME_FORMAT)))


def local_micros(ts, tz) -> Column:
    """Microseconds of the local wall clock of ``ts`` in zone ``tz``, counted from 1970-01-01 00:00."""
    return F.unix_micros(F.from_utc_timestamp(_col(ts), _col(tz)))


def local_day(ts, tz) -> Column:
    """The local calendar date of instant ``ts`` in zone ``tz``."""
    return F.date_from_unix_date(F.floor(local_micros(ts, tz) / F.lit(MICROS_PER_DAY)).cast("int"))


def local_wall_clock(ts, tz) -> Column:
    """Wall-clock time of ``ts`` in ``tz`` as a zone-less timestamp (UTC session)."""
    return F.from_utc_timestamp(_col(ts), _col(tz)).cast("timestamp_ntz")


def local_hour_start(ts, tz) -> Column:
    """The instant at which the local clock hour containing ``ts`` begins.

    For whole-hour offsets it is the UTC hour; for offsets such as +05:30 it
    falls on the half hour. Offsets change only at local hour boundaries, so
    subtracting the minutes and seconds of the local clock is exact.
    """
    ts = _col(ts)
    into_hour = F.pmod(local_micros(ts, tz), F.lit(MICROS_PER_HOUR))
    return F.timestamp_micros(F.unix_micros(ts) - into_hour)


def shift_elapsed_hours(ts, hours: int) -> Column:
    """``ts`` moved by ``hours`` elapsed hours, unaffected by clock changes."""
    return F.timestamp_micros(F.unix_micros(_col(ts)) + F.lit(hours * MICROS_PER_HOUR))


def localize_wall_clock(text, tz) -> Column:
    """Wall-clock text in zone ``tz`` to an instant.

    A time skipped by a clock change becomes the first valid instant after the
    gap; a time that occurs twice becomes null; unparseable text is null.
    """
    text, tz = _col(text), _col(tz)
    seconds = F.when(F.length(text) == 16, F.lit(":00")).otherwise(F.lit(""))
    wall = F.when(text.rlike(WALL_CLOCK_TEXT), F.concat(text, seconds, F.lit("+00:00")).try_cast("timestamp"))

    def instant(times: Column) -> Column:
        guess, wall_us = times["guess"], F.unix_micros(times["wall"])
        guess_us = F.unix_micros(guess)
        # Most times lie far from any clock change: an hour earlier and later, the clock shows just that.
        steady = reduce(Column.__and__, [local_micros(F.timestamp_micros(guess_us + F.lit(move)), tz) == wall_us + F.lit(move)
                                         for move in (-MICROS_PER_HOUR, MICROS_PER_HOUR)])
        # Clocks change by an hour, or by half an hour in a few zones.
        moves = [sign * MICROS_PER_HOUR // part for sign in (1, -1) for part in (1, 2)]
        others = [local_micros(F.timestamp_micros(guess_us + F.lit(move)), tz) == wall_us for move in moves]
        repeated = reduce(Column.__or__, others)
        skipped = local_micros(guess, tz) != wall_us
        return (F.when(guess.isNull(), F.lit(None).cast("timestamp"))
                .when(steady, guess)
                .when(repeated, F.lit(None).cast("timestamp"))
                .when(skipped, F.timestamp_micros(guess_us - F.pmod(wall_us, F.lit(MICROS_PER_HOUR))))
                .otherwise(guess))

    return _with_value(wall, lambda w: _with_value(F.struct(w.alias("wall"), F.to_utc_timestamp(w, tz).alias("guess")), instant))

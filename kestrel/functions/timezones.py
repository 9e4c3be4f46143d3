"""Session-time-zone-free conversions between instants and wall clocks.

Spark renders ``timestamp`` values in the session time zone.  The jobs state
their calendar rules in UTC (or another named zone), so they move instants to
``timestamp_ntz`` wall clocks explicitly and never depend on the session.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_wall_clock(instant: Column | str) -> Column:
    """The UTC wall clock (timestamp_ntz) of an instant (timestamp), to the microsecond."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(instant)), F.expr(_EPOCH_NTZ))


def zone_wall_clock(instant: Column | str, zone: str) -> Column:
    """The wall clock of an instant in a named zone, with that zone's daylight-saving rules."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall_clock(instant))


def instant_from_utc(wall: Column | str) -> Column:
    """The instant (timestamp) whose UTC wall clock is the given timestamp_ntz.

    It is put together from the clock's parts: ``timestamp_diff`` would move times that daylight saving skips in
    the session's zone.
    """
    w = _col(wall)
    minutes = F.unix_date(F.to_date(w)).cast("bigint") * 1440 + F.hour(w) * 60 + F.minute(w)
    return F.timestamp_micros(minutes * 60_000_000 + (F.date_part(F.lit("SECOND"), w) * 1_000_000).cast("bigint"))


def utc_date(instant: Column | str) -> Column:
    """The UTC calendar date of an instant."""
    return F.to_date(utc_wall_clock(instant))


_MICROS_PER_DAY = 86_400_000_000


def floor_instant(instant: Column | str, unit_micros: int) -> Column:
    """The instant truncated to a whole multiple of ``unit_micros`` since the epoch (UTC days, seconds, ...)."""
    micros = F.unix_micros(_col(instant))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(unit_micros)))


def shift_days(instant: Column | str, days: int) -> Column:
    """The instant moved by whole 24-hour days, so its UTC time of day is kept (no calendar or DST rules)."""
    return F.timestamp_micros(F.unix_micros(_col(instant)) + F.lit(days * _MICROS_PER_DAY))


# English month abbreviations of date labels, January first.
MONTH_ABBREVIATIONS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")


def wall_clock_labels(wall: Column) -> dict[str, Column]:
    """Date labels of a timestamp_ntz wall clock, built from its parts so no time zone is consulted (null stays null)."""
    y, mo, d = F.year(wall), F.month(wall), F.dayofmonth(wall)
    h, mi, s = F.hour(wall), F.minute(wall), F.second(wall)
    month_name = F.element_at(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]), mo)
    labels = {
        "label_iso": F.format_string("%04d-%02d-%02d %02d:%02d:%02d", y, mo, d, h, mi, s),
        "label_compact": F.format_string("%04d%02d%02d%02d%02d%02d", y, mo, d, h, mi, s),
        "label_en": F.format_string("%s %02d, %04d", month_name, d, y),
        "label_zh": F.format_string("%04d年%02d月%02d日", y, mo, d),
    }
    return {name: F.when(wall.isNotNull(), label) for name, label in labels.items()}


# Time layouts accepted when cleaning mixed-format time text, tried in order.  The groups are
# year, month, day, hour, minute, second and an optional fraction of a second; 'Z' marks UTC.
TIMESTAMP_LAYOUTS = (
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]{1,6})?Z$",
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]{1,6})?$",
    r"^([0-9]{4})([0-9]{2})([0-9]{2})([0-9]{2})([0-9]{2})([0-9]{2})()$",
    r"^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2}) ([0-9]{1,2}):([0-9]{2}):([0-9]{2})()$",
)


def _from_layout(text: Column, layout: str) -> Column:
    def part(i: int) -> Column:
        return F.regexp_extract(text, layout, i)

    fraction = F.when(part(7) != "", F.concat(F.lit("0"), part(7)).cast("decimal(8,6)")).otherwise(F.lit(0))
    seconds = part(6).cast("decimal(8,6)") + fraction
    wall = F.try_make_timestamp_ntz(
        part(1).cast("int"), part(2).cast("int"), part(3).cast("int"),
        part(4).cast("int"), part(5).cast("int"), seconds,
    )
    return F.when(text.rlike(layout), wall)


def parse_mixed_timestamp(
    text: Column | str, layouts=TIMESTAMP_LAYOUTS, earliest: str = "1900-01-01 00:00:00"
) -> Column:
    """Wall clock (timestamp_ntz) of the first layout that matches the whole text and names a time that
    exists (no 30 February, no second 60); null before ``earliest`` or when nothing matches.

    Parts go straight into ``try_make_timestamp_ntz``, so no session time
    zone, and none of its daylight-saving gaps, is involved.
    """
    t = _col(text)
    parsed = F.coalesce(*[_from_layout(t, layout) for layout in layouts])
    return F.when(parsed >= F.lit(earliest).cast("timestamp_ntz"), parsed)

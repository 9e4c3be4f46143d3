"""Fields of raw web-server access-log lines, as JVM-side column expressions.

Line layout: ``ip - - [dd/MMM/yyyy:HH:mm:ss +0800] "METHOD path PROTOCOL" status bytes seconds``.
Lines are dirty (truncated, missing quotes, a leading U+FEFF), so every helper
yields null instead of failing when its field is absent.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from kestrel.functions.parsing import DECIMAL_TEXT
from kestrel.functions.timezones import MONTH_ABBREVIATIONS, instant_from_utc

# First bracketed time field: day/month-name/year:time, a space and a numeric offset.
LOG_TIME_FIELD = r"\[([0-9]{2}/[A-Za-z]{3}/[0-9]{4}):([0-9]{2}:[0-9]{2}:[0-9]{2}) ([+-][0-9]{4})\]"
# The same field captured whole, for parsing with its offset in one step.
LOG_TIME_TEXT = r"\[([0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})\]"


# A whole line: client, two words, time, request in quotes, status, bytes and seconds, with single spaces between them.
FULL_LINE = (
    r'\A[^ "]+ [^ "]+ [^ "]+ \[[0-9]{2}/(?:' + "|".join(MONTH_ABBREVIATIONS) + r')/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}\] '
    r'"[^ "]+ [^ "]+ [^ "]+" [0-9]+ (?:[0-9]+|-) [+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z'
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def request_start(line: Column | str) -> Column:
    """1-based position of the first 'GET', else of the first 'POST'; 0 when neither occurs."""
    l = _col(line)
    get_at = F.instr(l, "GET")
    return F.when(get_at > 0, get_at).otherwise(F.instr(l, "POST"))


def request_text(line: Column | str) -> Column:
    """Method and path: from the first 'GET' (else 'POST') up to the next 'HTTP', trimmed.

    Null when the line has no method, or no 'HTTP' after it (a rejected line).
    """
    l = _col(line)
    start = request_start(l)
    rest = F.substring(l, start, F.length(l))
    end = F.instr(rest, "HTTP")
    return F.when((start > 0) & (end > 0), F.trim(F.substring(rest, F.lit(1), end - 1)))


def is_rejected_request(line: Column | str) -> Column:
    """A line with a method but no 'HTTP' after it: counted as a reject, never as a hit."""
    l = _col(line)
    return (request_start(l) > 0) & request_text(l).isNull()


def log_day(line: Column | str) -> Column:
    """The local calendar date written in the line's first bracketed time field."""
    return F.try_to_date(F.regexp_extract(_col(line), LOG_TIME_FIELD, 1), "dd/MMM/yyyy")


def log_instant(line: Column | str) -> Column:
    """The instant of the line's first bracketed time field, using its own numeric offset."""
    text = F.regexp_extract(_col(line), LOG_TIME_TEXT, 1)
    return F.try_to_timestamp(text, F.lit("dd/MMM/yyyy:HH:mm:ss Z"))


def client_key(line: Column | str) -> Column:
    """Text before the first space of the trimmed line, or the whole trimmed line."""
    t = F.trim(_col(line))
    return F.substring_index(t, " ", 1)


def response_seconds(line: Column | str) -> Column:
    """The last space-separated field of the trimmed line as a decimal, else null."""
    last = F.substring_index(F.trim(_col(line)), " ", -1)
    return F.when(last.rlike(DECIMAL_TEXT), last.try_cast("double"))


def status_code(line: Column | str) -> Column:
    """The HTTP status: the three digits after the closing quote of the request, else null."""
    code = F.regexp_extract(_col(line), r'"\s+([0-9]{3})\s', 1)
    return F.when(code != "", code.cast("int"))


def _computed_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once a row, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def log_record(line: Column | str) -> Column:
    """All fields of a line as one struct, or null unless the whole line has the log's layout and a real time.

    The fields are separated by single spaces and hold none, so one split finds them all.
    """
    text = F.trim(_col(line), F.lit(" \ufeff"))
    return F.when(text.rlike(FULL_LINE), _computed_once(F.split(text, " ", -1), _record_of_fields))


def _record_of_fields(fields: Column) -> Column:
    def field(i: int) -> Column:
        return F.get(fields, F.lit(i))

    def number(text: Column, start: int, length: int) -> Column:
        return F.substring(text, start, length).try_cast("int")

    time, offset, target, size = field(3), field(4), field(6), field(9)  # [dd/MMM/yyyy:HH:mm:ss and +HHmm]
    month = F.array_position(F.array(*map(F.lit, MONTH_ABBREVIATIONS)), F.substring(time, 5, 3)).cast("int")
    wall_clock = F.try_make_timestamp_ntz(
        number(time, 9, 4), month, number(time, 2, 2), number(time, 14, 2), number(time, 17, 2),
        F.substring(time, 20, 2).try_cast("decimal(8,6)"),
    )
    ahead = number(offset, 2, 2) * 60 + number(offset, 4, 2)
    ahead = F.when(offset.startswith("-"), -ahead).otherwise(ahead)
    status, size_in_bytes, seconds = field(8).try_cast("int"), size.try_cast("bigint"), field(10).try_cast("double")
    fits = status.isNotNull() & ((size == "-") | size_in_bytes.isNotNull()) & (F.abs(seconds) < float("inf"))

    def record(wall: Column) -> Column:
        return F.when(wall.isNotNull() & (number(time, 20, 2) < 60) & fits, F.struct(
            F.to_date(wall).alias("day"),
            F.timestamp_add("MINUTE", -ahead, instant_from_utc(wall)).alias("requested_at"),
            field(0).alias("client"),
            F.substring(field(5), F.lit(2), F.length(field(5))).alias("method"),
            F.substring_index(target, "?", 1).alias("path"),
            F.when(F.instr(target, "?") > 0, F.substring(target, F.instr(target, "?") + 1, F.length(target))).alias("query"),
            F.rtrim(field(7), F.lit('"')).alias("protocol"),
            status.alias("status"),
            size_in_bytes.alias("bytes"),
            seconds.alias("seconds"),
        ))

    return _computed_once(wall_clock, record)

"""Strict, null-safe parsing of raw text fields into typed columns.

Every helper returns a Column that is null when the text does not hold a
value of the wanted type, so bad input is filtered or quarantined instead of
failing the job (Spark runs with ANSI casts, which would raise).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign and ASCII digits, nothing else (no spaces, no decimal point).
INTEGER_TEXT = r"^[+-]?[0-9]+$"
# Plain decimal notation with an optional exponent, e.g. 12, -3.5, .5, 1e3.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_int(text: Column | str) -> Column:
    """The text as a 32-bit int, or null when it is not exactly an integer in range."""
    t = _col(text)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("int"))


def strict_long(text: Column | str) -> Column:
    """The text as a 64-bit long, or null when it is not exactly an integer in range."""
    t = _col(text)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("bigint"))


def strict_double(text: Column | str) -> Column:
    """The text as a double, or null unless it is a plain decimal number (no NaN, no Infinity)."""
    t = _col(text)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))


def trimmed(text: Column | str) -> Column:
    """Leading and trailing spaces removed (only U+0020, as in the raw files)."""
    return F.trim(_col(text))


def base_name(path: Column | str) -> Column:
    """The part of a path after its last '/'."""
    return F.substring_index(_col(path), "/", -1)


def split_trimmed(text: Column | str, separator_regex: str) -> Column:
    """Split on a regex, keeping empty fields (also trailing ones), each field trimmed of spaces."""
    return F.transform(F.split(_col(text), separator_regex, -1), lambda f: F.trim(f))


def under_folder(file_name: Column | str, folder: str) -> Column:
    """True for files below a folder prefix such as 'input/prose/' (pushed to the Parquet scan)."""
    return _col(file_name).startswith(folder)

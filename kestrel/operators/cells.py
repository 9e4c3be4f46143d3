"""Queries over a wide-column table stored as cells ``(row_key, family, qualifier, value, version)``.

A row is a distinct row key; a cell's value is its newest version.  Every
query first reduces the cells to their newest versions with an ordinary
aggregate (combined map-side, so repeated copies and old versions of a hot
row never travel), then builds only the columns it needs.  Filters on the
row key and on the family/qualifier are applied to the raw cells, where
Spark pushes them into the Parquet scan.

A condition is a ``Cond(family, qualifier, value)``.  ``keep_missing``
decides whether a row that lacks the tested column passes, as a wide-column
store's value filter does by default.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CELL_KEY = ["row_key", "family", "qualifier"]


@dataclass(frozen=True)
class Cond:
    family: str
    qualifier: str
    value: str

    def __post_init__(self):
        if not all(isinstance(p, str) for p in (self.family, self.qualifier, self.value)):
            raise ValueError(f"malformed condition {self!r}")
        if not self.family or not self.qualifier:
            raise ValueError(f"malformed condition {self!r}")


@dataclass(frozen=True)
class ColumnSpec:
    family: str
    qualifier: str
    name: str


# The user table's columns: profile fields in family 'info', the visit counter in 'stat'.
USER_COLUMNS = tuple(
    [ColumnSpec("info", q, q) for q in ("name", "age", "city", "gender", "email", "phone", "level", "bio")]
    + [ColumnSpec("stat", "visits", "visits")]
)


def latest_cells(cells: DataFrame) -> DataFrame:
    """One row per cell with the value of its largest version."""
    newest = F.max(F.struct("version", "value")).alias("__v")
    return cells.groupBy(*CELL_KEY).agg(newest).select(*CELL_KEY, F.col("__v.value").alias("value"))


def _is(family: str, qualifier: str) -> Column:
    return (F.col("family") == family) & (F.col("qualifier") == qualifier)


def row_view(cells: DataFrame, columns: Sequence[ColumnSpec]) -> DataFrame:
    """One row per row key (every key of the table, any family) with the newest value of each column.

    Columns are matched by (family, qualifier), never by position; a missing
    cell is null.  The pivot is one aggregation by row key: for each column,
    ``max_by(value, version)`` over that column's cells only, so the cells
    are shuffled once and a row's old versions are dropped map-side.
    """
    aggs = [
        F.max_by(F.col("value"), F.when(_is(c.family, c.qualifier), F.col("version"))).alias(c.name)
        for c in columns
    ]
    return cells.groupBy("row_key").agg(*aggs)


def scan_column(cells: DataFrame, family: str, qualifier: str) -> DataFrame:
    """Every row key with the newest value of one column, or null."""
    return row_view(cells, [ColumnSpec(family, qualifier, "value")])


def _check(conds: Sequence[Cond]) -> list[Cond]:
    conds = list(conds)
    if not conds:
        raise ValueError("at least one condition is needed")
    for c in conds:
        if not isinstance(c, Cond):
            raise ValueError(f"malformed condition {c!r}")
    return conds


def _holds(value: Column, wanted: str, keep_missing: bool) -> Column:
    return F.coalesce(value == F.lit(wanted), F.lit(keep_missing))


def where_equals(cells: DataFrame, cond: Cond, keep_missing: bool = True) -> DataFrame:
    """Rows whose newest value of the column equals the value (exact); missing cells pass if asked."""
    cond = _check([cond])[0]
    view = scan_column(cells, cond.family, cond.qualifier)
    return view.filter(_holds(F.col("value"), cond.value, keep_missing))


def _condition_names(conds: Sequence[Cond]) -> list[str]:
    """The output column of each condition: its qualifier, after its family if several families have it."""
    families: dict[str, set[str]] = {}
    for c in conds:
        families.setdefault(c.qualifier, set()).add(c.family)
    return [c.qualifier if len(families[c.qualifier]) == 1 else f"{c.family}_{c.qualifier}" for c in conds]


def _condition_view(cells: DataFrame, conds: Sequence[Cond]) -> tuple[DataFrame, list[str]]:
    names = _condition_names(conds)
    specs = {name: ColumnSpec(c.family, c.qualifier, name) for c, name in zip(conds, names)}
    return row_view(cells, list(specs.values())), list(specs)


def where_all(cells: DataFrame, conds: Sequence[Cond], keep_missing: bool = True) -> DataFrame:
    """Rows meeting every column equality; returns the key and the tested columns."""
    conds = _check(conds)
    view, names = _condition_view(cells, conds)
    test = reduce(lambda a, b: a & b, [_holds(F.col(n), c.value, keep_missing) for c, n in zip(conds, _condition_names(conds))])
    return view.filter(test).select("row_key", *names)


def where_any(cells: DataFrame, conds: Sequence[Cond], keep_missing: bool = True) -> DataFrame:
    """Rows meeting at least one column equality; returns the key and the tested columns."""
    conds = _check(conds)
    view, names = _condition_view(cells, conds)
    test = reduce(lambda a, b: a | b, [_holds(F.col(n), c.value, keep_missing) for c, n in zip(conds, _condition_names(conds))])
    return view.filter(test).select("row_key", *names)


def where_regex(cells: DataFrame, family: str, qualifier: str, pattern: str) -> DataFrame:
    """Rows whose newest value of the column contains a regex match (case-sensitive, dot matches newline).

    Only that column is read, so rows lacking it drop out.
    """
    column = cells.filter(_is(family, qualifier))
    return latest_cells(column).filter(F.col("value").rlike("(?s)" + pattern)).select("row_key", "value")


def cells_containing(cells: DataFrame, text: str) -> DataFrame:
    """Newest cells, in any column, whose value contains ``text`` ignoring case."""
    return latest_cells(cells).filter(F.lower("value").contains(text.lower())).select(*CELL_KEY, "value")


def where_key_contains(cells: DataFrame, parts: Sequence[str]) -> DataFrame:
    """Distinct row keys containing any of the parts, ignoring case; keys returned as stored."""
    if not parts:
        raise ValueError("at least one key part is needed")
    key = F.lower("row_key")
    test = reduce(lambda a, b: a | b, [key.contains(p.lower()) for p in parts])
    return cells.filter(test).select("row_key").distinct()


def page_scan(
    cells: DataFrame,
    conds: Sequence[Cond],
    start: str | None = None,
    stop: str | None = None,
    size: int = 1000,
) -> DataFrame:
    """One page: rows with start <= key < stop whose tested columns contain the texts (ignoring
    case; a missing column passes), first ``size`` rows by key, with the tested columns."""
    conds = _check(conds)
    in_range = F.lit(True)
    if start is not None:
        in_range = in_range & (F.col("row_key") >= start)
    if stop is not None:
        in_range = in_range & (F.col("row_key") < stop)
    view, names = _condition_view(cells.filter(in_range), conds)
    test = reduce(
        lambda a, b: a & b,
        [F.coalesce(F.lower(F.col(n)).contains(c.value.lower()), F.lit(True)) for c, n in zip(conds, _condition_names(conds))],
    )
    return view.filter(test).orderBy("row_key").limit(size).select("row_key", *names)


def count_rows(cells: DataFrame, cond: Cond, keep_missing: bool = True) -> DataFrame:
    """One row: all row keys, those passing the equality (missing passes if asked), and strict matches."""
    cond = _check([cond])[0]
    view = scan_column(cells, cond.family, cond.qualifier)
    equal = F.col("value") == cond.value
    return view.agg(
        F.count(F.lit(1)).alias("n_all"),
        F.count_if(_holds(F.col("value"), cond.value, keep_missing)).alias("n_match"),
        F.count_if(F.coalesce(equal, F.lit(False))).alias("n_strict"),
    )


def change_history(cells: DataFrame) -> DataFrame:
    """Each value that a cell has held and its period: (row_key, family, qualifier, value, valid_from, valid_to).

    A version that repeats the value before it is no change; the newest value has no ``valid_to``.
    """
    versions = Window.partitionBy(*CELL_KEY).orderBy("version")
    before = F.lag("value").over(versions)
    changes = cells.select(*CELL_KEY, "value", "version").distinct().withColumn("__before", before)
    changes = changes.where(F.col("__before").isNull() | (F.col("__before") != F.col("value")))
    return changes.select(*CELL_KEY, "value", F.col("version").alias("valid_from"), F.lead("version").over(versions).alias("valid_to"))

"""Stays at locations: against SQL on stored records, and against a plain loop on made-up ones."""

from __future__ import annotations

import itertools
import os
import random

import pytest

from kestrel.plans import stays
from kestrel.plans.jobs import run_job
from kestrel.plans.text_files import stay_records
from tests.compare import assert_same_rows, duckdb_connection, duckdb_rows, rows_of, spark_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_records(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    assert_same_rows(spark_rows(stays.location_stays(spark, tables)), duckdb_rows(duckdb_connection(tables), stays.LOCATION_STAYS_SQL))


def _expected(records):
    """(phone, location, arrived_at, left_at, seconds, n) from (phone, location, day, nanoseconds of the day, text)."""
    rows = []
    for phone, mine in itertools.groupby(sorted(records), key=lambda r: r[0]):
        in_order = sorted(mine, key=lambda r: (r[2], r[3], r[1]))
        runs = [list(run) for _, run in itertools.groupby(in_order, key=lambda r: r[1])]
        for run, after in zip(runs, [*runs[1:], None]):
            first = run[0]
            left = after and (after[0][2] - first[2]) * 86_400 * 10**9 + after[0][3] - first[3]
            rows.append((phone, first[1], first[4], after and after[0][4], None if after is None else left // 10**9, len(run)))
    return rows


def test_stays_across_days(spark, scratch_dir):
    # Made-up records: few locations and few per day, so that stays begin, go on and end in other days.
    rng = random.Random(5)
    records = []
    for _ in range(400):
        day, nanos = rng.randint(1, 28), rng.choice([0, 1, 999_999_999, rng.randrange(86_400 * 10**9)])
        s = nanos // 10**9
        text = f"2024-02-{day:02d} {s // 3600:02d}:{s // 60 % 60:02d}:{s % 60:02d}.{nanos % 10**9:09d}"
        records.append((rng.choice("abcde"), rng.choice([1, 1, 1, 2]), day, nanos, text))
    lines = [f"{phone} {location} 3 {text} 5 5 5 5" for phone, location, _, _, text in records]
    broken = ["", "a 1 3 2024-02-30 10:00:00.000000000 5 5 5 5", "a 1 3 2024-02-01 10:00:00.0 5 5 5 5", "a x 3 2024-02-01 10:00:00.000000000 5 5 5 5"]
    df = spark.createDataFrame([("f", i, t) for i, t in enumerate(lines + broken)], "file_name string, line_no long, line string")
    assert_same_rows(spark_rows(stays.stays(stay_records(df.repartition(5)))), rows_of(_expected(records)))

    folder = os.path.join(scratch_dir, "stay")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.txt"), "w") as out:
        out.write("\n".join(lines + broken))
    result = run_job(spark, "location_stays", folder, os.path.join(scratch_dir, "out"))
    assert result.succeeded and result.counters == {"rejected": len(broken)}

"""Bad-record policies on shop lines the test writes (made-up files)."""

from __future__ import annotations

import pytest

from kestrel.operators.validation import enforce
from kestrel.plans.shop import shop_records


def _lines(spark):
    rows = [
        ("input/join/order_1.csv", 1, "#order_id,order_date,pid,amount"),
        ("input/join/order_1.csv", 2, "1,2024-03-05,P1,3"),
        ("input/join/order_1.csv", 3, "2,2024-03-05,P2,3件"),
        ("input/join/order_1.csv", 4, "3,2024-03-05,P3"),
        ("input/join/products.csv", 1, "P1, pen ,7,1.50"),
        ("input/join/products.csv", 2, "P2,cup,8,N/A"),
        ("input/join/products.csv", 3, "   "),
    ]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_quarantine_keeps_reasons(spark):
    checked = enforce(shop_records(_lines(spark)), "quarantine")
    rejects = {(r.line_no, r.kind, r.reason) for r in checked.rejects.collect()}
    assert rejects == {(3, "order", "bad_number"), (4, "order", "field_count"), (2, "product", "bad_number")}
    assert checked.good.count() == 2


def test_drop_and_fail(spark):
    records = shop_records(_lines(spark))
    assert enforce(records, "drop").good.count() == 2
    with pytest.raises(Exception, match="bad record"):
        enforce(records, "fail").good.collect()
    clean = records.filter("reason IS NULL")
    assert enforce(clean, "fail").good.count() == 2
    with pytest.raises(ValueError):
        enforce(records, "ignore")

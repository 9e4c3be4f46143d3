"""Repeated lines against brute force."""

from __future__ import annotations

import random

from kestrel.llm.lines import remove_repeated_lines


def _expected(rows):
    last = (1 << 63) - 1
    first: dict[tuple, tuple] = {}
    split = [(last if i is None else i, i, t, None if t is None else t.split("\n")) for i, t in rows]
    windows = lambda lines: [(at, tuple(lines[at : at + 3])) for at in range(len(lines or []) - 2) if "".join(lines[at : at + 3]).strip(" ")]
    for key, _, _, lines in split:
        for at, window in windows(lines):
            first[window] = min(first.get(window, (last, last)), (key, at))
    out = []
    for key, doc_id, text, lines in split:
        gone = {at + k for at, window in windows(lines) if first[window] < (key, at) for k in range(3)}
        kept = "\n".join(x for i, x in enumerate(lines or []) if i not in gone)
        out.append((doc_id, text if not gone else kept, len(lines or []), len(gone)))
    return sorted(out, key=str)


def test_repeated_lines(spark):
    pick = random.Random(2)
    lines = ["", " ", "one", "two", "three", "déjà", "x" * 3000, "four", "five"]
    rows = [(i, "\n".join(pick.choices(lines, k=pick.randint(0, 12)))) for i in range(60)]
    rows += [(3, rows[3][1]), (None, rows[8][1]), (None, None), (61, ""), (62, "\n" * 9), (63, "one\ntwo\nthree\n" * 50)]
    docs = spark.createDataFrame([(a, b, "tag", 7) for a, b in rows], "doc_id long, text string, id string, lines int").repartition(4)
    found = remove_repeated_lines(docs)
    assert found.columns == ["doc_id", "text", "id", "lines", "line_counts"]
    assert sorted(((r.doc_id, r.text, *r.line_counts) for r in found.collect()), key=str) == _expected(rows)
    assert remove_repeated_lines(docs.limit(0)).count() == 0

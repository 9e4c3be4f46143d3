"""Personal data: the patterns against their plain definition, and what the classifier adds.

All addresses, numbers and tokens here are made up for the test.
"""

from __future__ import annotations

import hashlib
import random
import re

from kestrel.llm import private_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def _holds(kind, match):
    digits = re.sub("[^0-9]", "", match)
    if kind == "ip":
        return all(int(x) <= 255 for x in match.split("."))
    if kind == "card":
        return 12 <= len(digits) <= 19 and _luhn(digits)
    return kind == "email" or 9 <= len(digits) <= 15


def _base(text):
    kinds = list(PATTERNS)
    found = [(m.start(), kinds.index(k), m.end()) for k, p in PATTERNS.items() for m in re.finditer(p, text or "") if _holds(k, m[0])]
    return ",".join(f"{kinds[k]}:{a}:{b}" for a, k, b in sorted(found)), [sum(x[1] == k for x in found) for k in range(4)]


def test_patterns_and_added_spans(spark):
    pick = random.Random(9)
    pieces = ["é ", "a", "b.c", "@", ".", "-", "+", " ", "4111 1111 1111 1111", "4111-1111-1111-1112", "10.0.0.1", "1.2.3.256.7", "007", "+49 (30) 1234-567", "x@y.zz", "0", "55", "\n"]
    texts = ["".join(pick.choices(pieces, k=pick.randint(0, 25))) for _ in range(800)]
    texts += [None, "", "1" * 30000, "a@" * 2000, "+1 " + " " * 9000 + "2", "1." * 5000, "a" * 50000 + "@b.c"]
    token = lambda: "".join(pick.choices("0123456789abcdef", k=40))
    secrets = [f'word word token = "{token()}" more words' for _ in range(60)]
    numbers = [f"the number {pick.randint(10**13, 10**14)} of nothing" for _ in range(60)]
    rows = list(enumerate(texts + secrets + numbers))
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, kinds int").repartition(4)
    found = {r.doc_id: r for r in private_data.find_private_data(docs).collect()}
    assert len(found) == len(rows)
    for i, text in rows:
        spans, counts = _base(text)
        assert [found[i][f"n_{k}"] for k in PATTERNS] == counts, text
        assert found[i].base_sha256 == hashlib.sha256(spans.encode()).hexdigest(), text
        assert set(filter(None, spans.split(","))) <= set(found[i].spans.split(","))
        if i >= len(texts):
            assert found[i].n_secret == (i < len(texts) + len(secrets)), text
    assert f"secret:19:59" in found[len(texts)].spans
    assert private_data.find_private_data(docs.limit(0)).count() == 0

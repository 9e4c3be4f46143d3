"""Small made-up corpora for the text operators."""

from __future__ import annotations

import random

import pytest


def invented_texts(seed: int, count: int, vocabulary: int = 300) -> list[str | None]:
    """Random words in lines, with passages that repeat across and within texts, copies, and odd rows."""
    pick = random.Random(seed)
    words = ["".join(pick.choices("abcdeéñß", k=pick.randint(1, 9))) for _ in range(vocabulary)]
    prose = lambda n: "".join(pick.choice(words) + pick.choice([" "] * 8 + ["\n", "  "]) for _ in range(n))
    passages = [prose(pick.randint(10, 60)) for _ in range(6)]
    texts: list[str | None] = [None, "", " \n\t ", "one", "a " * 400, "x" * 700]
    while len(texts) < count:
        text = prose(pick.randint(0, 150))
        for _ in range(pick.randint(0, 2)):
            text += pick.choice(passages) + prose(pick.randint(0, 30))
        texts.append(text)
        if pick.random() < 0.2:
            texts.append(text if pick.random() < 0.5 else text.replace(pick.choice(words), "changed", 2))
    return texts


@pytest.fixture(scope="session")
def corpus() -> list[tuple[int | None, str | None]]:
    texts = invented_texts(7, 120)
    rows = [(i * 3, x) for i, x in enumerate(texts)]
    random.Random(3).shuffle(rows)
    return [*rows, rows[5], (None, texts[40]), (None, "only here " * 9)]


@pytest.fixture(scope="session")
def documents(spark, corpus):
    """The corpus with columns whose names the operators use themselves."""
    rows = [(a, b, None, 1, 2.0) for a, b in corpus]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, start int, n double").repartition(5)

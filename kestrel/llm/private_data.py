"""Personal data in texts: fixed patterns, and a span classifier trained by weak supervision.

Patterns with checks find addresses and numbers.  Other strings that might give
something away, such as access tokens, are judged without labelled examples: simple labelers
vote on each, expectation-maximisation estimates how far each labeler can be
trusted, and the resulting probabilities train a classifier on the strings' features.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.session import work_path
from kestrel.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int]

_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_FOUR_NUMBERS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_SPACED_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def emails(text: str) -> list[Span]:
    """Each at sign with a domain after it and, back to the last match, characters of a local part before it."""
    found: list[Span] = []
    at, free = text.find("@"), 0
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL_PART:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            free = domain.end()
            found.append((start, free))
        at = text.find("@", max(at + 1, free))
    return found


def addresses(text: str) -> list[Span]:
    small = lambda part: len(part := part.lstrip("0")) < 3 or len(part) == 3 and part <= "255"
    return [m.span() for m in _FOUR_NUMBERS.finditer(text) if all(map(small, m[0].split(".")))]


def has_check_digit(digits: str) -> bool:
    """The Luhn check: from the right, every second digit doubled, digit sums added up."""
    numbers = [int(d) for d in reversed(digits)]
    return (sum(numbers[::2]) + sum(n * 2 - 9 * (n > 4) for n in numbers[1::2])) % 10 == 0


def cards(text: str) -> list[Span]:
    found = []
    for match in _SPACED_DIGITS.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and has_check_digit(digits):
            found.append(match.span())
    return found


def phones(text: str) -> list[Span]:
    return [m.span() for m in _PHONE.finditer(text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]


FINDERS = dict(zip(KINDS, (emails, addresses, cards, phones)))

#: Strings with a digit; what the labelers vote on.
_CODED = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z+/_-]*+[0-9][A-Za-z0-9+/_-]*+")
LEAST_CODE = 12
#: Words that announce something secret.
GAZETTEER = re.compile(r"token|secret|passw|api.?key|private.?key|credential|bearer|auth|clave|contraseña|mot de passe|kennwort|passwort", re.I)
_ASSIGNED = re.compile(r"[=:]\s*[\"']?$")
_LONG_WORD = re.compile(r"[A-Za-z]{9}")
_CHANGE = re.compile(r"[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])")
ABSTAIN, NO, YES = 0, 1, 2
LABELERS = 5
FEATURES = 6


def judge_string(text: str, start: int, end: int) -> tuple[int, int]:
    """The labelers' votes, as digits to base 3, and the features that the classifier sees, as digits to base 4."""
    value, before = text[start:end], text[max(0, start - 30) : start]
    changes = len(_CHANGE.findall(value))
    announced, assigned = bool(GAZETTEER.search(before)), bool(_ASSIGNED.search(before))
    votes = (
        YES if re.fullmatch(r"[0-9a-f]{32,}|(?=.*[A-Z])(?=.*[a-z])[A-Za-z0-9+/_-]{20,}", value) else ABSTAIN,  # shape
        NO if value.isdigit() else ABSTAIN,  # a number that failed the checks above
        YES if announced else ABSTAIN,
        YES if assigned else NO,
        YES if changes >= 4 else NO,
    )
    features = (
        min(3, (end - start) // 12),
        min(3, changes // 3),
        int(value.isdigit()) + 2 * bool(_LONG_WORD.search(value)),
        int(announced),
        int(assigned),
        min(3, len(set(value)) // 6),
    )
    return sum(v * 3**i for i, v in enumerate(votes)), sum(f * 4**i for i, f in enumerate(features))


CANDIDATE = "struct<start: int, stop: int, votes: int, features: int>"
SPANS = f"doc_id long, kinds array<int>, starts array<int>, stops array<int>, candidates array<{CANDIDATE}>"


def find_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    fields = pa.struct([(name, pa.int32()) for name in ("start", "stop", "votes", "features")])
    for batch in batches:
        spans, candidates = [], []
        for text in batch.column("text").to_pylist():
            text = text or ""
            own = sorted((start, k, stop) for k, kind in enumerate(KINDS) for start, stop in FINDERS[kind](text))
            spans.append(own)
            others, last = [], 0
            for match in _CODED.finditer(text):
                start, stop = match.span()
                if stop - start < LEAST_CODE:
                    continue
                while last < len(own) and max(x[2] for x in own[last : last + len(KINDS)]) <= start:
                    last += 1
                if not any(a < stop and start < b for a, _, b in own[max(0, last - len(KINDS)) : last + len(KINDS)]):
                    others.append(dict(zip(("start", "stop", "votes", "features"), (start, stop, *judge_string(text, start, stop)))))
            candidates.append(others)
        numbers = pa.list_(pa.int32())
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch.column("doc_id"),
            "kinds": pa.array([[k for _, k, _ in x] for x in spans], numbers),
            "starts": pa.array([[a for a, _, _ in x] for x in spans], numbers),
            "stops": pa.array([[b for _, _, b in x] for x in spans], numbers),
            "candidates": pa.array(candidates, pa.list_(fields)),
        })


def digits_of(codes: np.ndarray, base: int, count: int) -> np.ndarray:
    return codes[:, None] // base ** np.arange(count) % base


def estimate_truth(votes: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """The probability that each pattern of votes marks a secret, by expectation-maximisation.

    Begins with the share of yes among the votes cast.  Each round estimates how
    often every labeler casts each vote on secrets and on others, and from
    that the probabilities anew.
    """
    cast = (votes != ABSTAIN).sum(axis=1)
    truth = ((votes == YES).sum(axis=1) + 0.5) / (cast + 1)
    for _ in range(rounds):
        logs = []
        for weight in (counts * truth, counts * (1 - truth)):
            log = np.full(len(votes), np.log(weight.sum() + 1))
            for labeler in range(votes.shape[1]):
                seen = np.bincount(votes[:, labeler], weights=weight, minlength=3) + 0.1
                log += np.log(seen / seen.sum())[votes[:, labeler]]
            logs.append(log)
        truth = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -500, 500)))
    return truth


def train_classifier(features: np.ndarray, truth: np.ndarray, counts: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights of a logistic regression on the features' values, by Newton steps."""
    inputs = one_hot(features)
    weights = np.zeros(inputs.shape[1])
    for _ in range(25):
        guess = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (counts * (truth - guess)) - ridge * weights
        curve = (inputs.T * (counts * guess * (1 - guess))) @ inputs + ridge * np.eye(len(weights))
        weights += np.linalg.solve(curve, slope)
    return weights


def one_hot(features: np.ndarray) -> np.ndarray:
    digits = digits_of(features, 4, FEATURES)
    return np.concatenate([np.ones((len(features), 1)), *(digits == value for value in range(1, 4))], axis=1)


def secret_features(spans: DataFrame) -> list[int]:
    """The combinations of features that the trained classifier takes for secrets.

    Votes and features are counted by Spark; there are at most 3 ** LABELERS * 4 ** FEATURES combinations.
    """
    counted = (
        spans.select(F.explode("candidates").alias("c")).groupBy("c.votes", "c.features").agg(F.count("*").alias("n")).toArrow()
    )
    if not counted.num_rows:
        return []
    votes, features, counts = (counted.column(k).to_numpy() for k in ("votes", "features", "n"))
    truth = estimate_truth(digits_of(votes, 3, LABELERS), counts)
    weights = train_classifier(features, truth, counts)
    seen = np.unique(features)
    return seen[one_hot(seen) @ weights > 0].tolist()


RESULT = ", ".join(["doc_id long", *(f"n_{k} long" for k in KINDS), "base_sha256 string", "spans string", "n_secret long"])


def write_spans(batches: Iterable[pa.RecordBatch], secret: frozenset[int]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns: dict[str, list] = {k.split()[0]: [] for k in RESULT.split(", ")}
        for row in batch.to_pylist():
            base = list(zip(row["starts"], row["kinds"], row["stops"]))
            secrets = [(c["start"], len(KINDS), c["stop"]) for c in row["candidates"] if c["features"] in secret]
            written = lambda spans: ",".join(f"{(*KINDS, 'secret')[kind]}:{start}:{stop}" for start, kind, stop in spans)
            columns["doc_id"].append(row["doc_id"])
            for k, kind in enumerate(KINDS):
                columns[f"n_{kind}"].append(row["kinds"].count(k))
            columns["base_sha256"].append(hashlib.sha256(written(base).encode()).hexdigest())
            columns["spans"].append(written(sorted(base + secrets)))
            columns["n_secret"].append(len(secrets))
        yield pa.RecordBatch.from_pydict({k: pa.array(v, pa.string() if k in ("base_sha256", "spans") else pa.int64()) for k, v in columns.items()})


def find_private_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each document with all spans of personal data in its whole text.

    ``spans`` lists ``kind:start:end`` by start, comma-joined, in code points with the
    end left out.  Kinds are email, ip, card and phone, found by patterns, and secret, found by
    the classifier trained on these documents.  ``n_<kind>`` counts them, and
    ``base_sha256`` is a digest of the spans found by patterns.

    A null text is empty; ids may be null or repeat; other columns are ignored.
    """
    spark = docs.sparkSession
    path = work_path(spark, "private-spans")
    docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(find_spans, SPANS).write.parquet(path)
    spans = spark.read.schema(SPANS).parquet(path)
    secret = frozenset(secret_features(spans))
    return spans.mapInArrow(lambda batches: write_spans(batches, secret), RESULT)


def private_data_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document, to mask it before training."""
    return find_private_data(read_table(spark, tables_dir, "documents"))

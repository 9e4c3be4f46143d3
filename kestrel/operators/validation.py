"""What to do with records that failed validation: fail the job, drop them, or set them aside.

Validation itself is a ``reason`` column (null for a good record) computed
by the reader of each format; this module applies the caller's policy.
Failing is done inside the plan with ``raise_error``, so the job fails on
the first bad record a task meets, without a separate pass or a collect.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

POLICIES = ("fail", "drop", "quarantine")


@dataclass
class Checked:
    """Good records, and the rejected ones when the policy keeps them (else None)."""

    good: DataFrame
    rejects: DataFrame | None


def enforce(records: DataFrame, policy: str = "fail", reason: str = "reason", describe: str = "line") -> Checked:
    """Apply a bad-record policy to records carrying a ``reason`` column.

    ``fail``: the good records, whose evaluation raises on the first bad one
    (the message names the reason and the ``describe`` column).  ``drop``:
    only the good records.  ``quarantine``: the good records and a table of
    the rejected ones with their reasons.
    """
    if policy not in POLICIES:
        raise ValueError(f"policy must be one of {POLICIES}, not {policy!r}")
    bad = F.col(reason).isNotNull()
    if policy == "fail":
        message = F.concat(F.lit("bad record ("), F.col(reason), F.lit("): "), F.col(describe).cast("string"))
        # The check is the filter predicate itself, so column pruning cannot remove it.
        return Checked(records.filter(F.when(bad, F.raise_error(message)).otherwise(F.lit(True))), None)
    good = records.filter(~bad)
    return Checked(good, records.filter(bad) if policy == "quarantine" else None)

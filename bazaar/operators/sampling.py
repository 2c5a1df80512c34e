"""Repeatable samples without replacement.

A row's place in the sample order is a seeded 64-bit hash of its key, so the
same seed and rows give the same sample however the input is partitioned,
and every row can be drawn. The sample is the ``n`` keys with the smallest
hashes. The hashes are uniform over the 64-bit range, so keeping the keys
whose hash falls below the cut that holds about twice ``n`` of them leaves a
small candidate set that certainly contains the ``n`` smallest (the cut is
widened until it holds at least ``n``); only the candidates are ordered. No
task and no step on the driver ever sees more than a few times ``n`` rows,
whatever the size of the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SPAN = 2**64
_LOWEST = -(2**63)


def sample_by_key(df: DataFrame, key: str, n: int, seed: int) -> DataFrame:
    """Exactly ``min(n, distinct keys)`` rows, one per key, chosen by a seeded hash."""
    draws = df.select(key).where(F.col(key).isNotNull()).distinct().withColumn(
        "_draw", F.xxhash64(F.lit(seed), F.col(key))
    )
    total = draws.count()
    share = min(1.0, 2.0 * n / total) if total else 1.0
    while True:
        if share >= 1.0:
            candidates = draws
            break
        cut = _LOWEST + int(share * _SPAN)
        candidates = draws.where(F.col("_draw") < F.lit(cut))
        if candidates.count() >= n:
            break
        share *= 2
    chosen = candidates.orderBy("_draw", key).limit(n).select(key)
    return df.join(chosen, key, "left_semi").dropDuplicates([key])

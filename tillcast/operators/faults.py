"""Planting faults into clean sales for data-quality tests.

Exactly ``floor(rate * n)`` rows are chosen: the rows with the smallest
seeded hash of their values. Finding them needs no global sort. Rows are
bucketed by hash; only buckets below a small multiple of the rate are
counted, the bucket counts (a few thousand numbers at most) go to the
driver, and only the one boundary bucket is ranked row by row. Its size is
set by ``bucket_rows``, whatever the table size. Exact repeats hash alike
and are told apart by a rank among themselves; since they are identical,
which copy is hit does not change the output.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.operators.synthetic import FAULT_RATE, uniform
from tillcast.session import cut_lineage


def flag_smallest(
    df: DataFrame, score: str, k: int, n: int, bucket_rows: int = 1_000_000, slack: float = 2.0
) -> DataFrame:
    """Add boolean ``chosen``: true on exactly the ``k`` rows with the
    smallest ``score`` (uniform in (0, 1)), ties broken by the other columns."""
    if k <= 0:
        return df.withColumn("chosen", F.lit(False))
    if k >= n:
        return df.withColumn("chosen", F.lit(True))
    width = min(1.0, bucket_rows / n)
    bucket = F.floor(F.col(score) / F.lit(width)).cast("bigint")
    limit = min(1.0, slack * k / n)
    boundary = None
    while boundary is None:
        counts = sorted(
            (r["b"], r["c"])
            for r in df.filter(F.col(score) < F.lit(limit))
            .groupBy(bucket.alias("b"))
            .agg(F.count(F.lit(1)).alias("c"))
            .collect()
        )
        # Buckets before the boundary lie wholly below ``limit``, so their
        # counts are complete; the boundary's own count may be partial.
        total = 0
        for b, c in counts:
            if total + c >= k:
                boundary, before = b, total
                break
            total += c
        limit = min(1.0, limit * 2)
    need = k - before
    others = [c for c in df.columns if c != score]
    rank = F.row_number().over(
        Window.partitionBy(bucket).orderBy(F.col(score), *[F.col(c) for c in others])
    )
    edge = (
        df.filter(bucket == F.lit(boundary))
        .withColumn("chosen", rank <= need)
    )
    rest = df.filter(bucket != F.lit(boundary)).withColumn("chosen", bucket < F.lit(boundary))
    return rest.unionByName(edge)


def value_hash(seed: int, tag: str, columns: list[str]) -> Column:
    return uniform(seed, tag, *[F.col(c) for c in columns])


def inject_faults(
    clean: DataFrame, rate: float = FAULT_RATE, seed: int = 42, value: str = "units_sold"
) -> DataFrame:
    """Set ``floor(k / 2)`` of ``k = floor(rate * n)`` chosen rows to -1 and
    the rest of them to null; every other value stays as it was.

    The input is read three times: for the count, for the rows of small hash
    (about twice as many as are chosen), which are checkpointed and hold all
    chosen rows, and for the other rows.
    """
    columns = clean.columns
    n = clean.count()
    k = math.floor(rate * n)
    scored = clean.withColumn("_pick", value_hash(seed, "fault", columns))
    limit, near, found = 2 * k / n if n else 0.0, None, -1
    while found < k:
        near = cut_lineage(scored.filter(F.col("_pick") < limit))
        limit, below, found = 2 * limit, limit, near.count()
    picked = flag_smallest(near, "_pick", k, n)
    chosen = cut_lineage(picked.filter(F.col("chosen")).select(*columns))
    signed = flag_smallest(
        chosen.withColumn("_sign", value_hash(seed, "sign", columns)), "_sign", k // 2, k
    )
    planted = signed.withColumn(
        value, F.when(F.col("chosen"), F.lit(-1.0)).otherwise(F.lit(None).cast("double"))
    )
    untouched = picked.filter(~F.col("chosen")).select(*columns)
    others = scored.filter(F.col("_pick") >= below).select(*columns)
    return planted.select(*columns).unionByName(untouched).unionByName(others)

"""Links between similar members of large groups, without listing all pairs.

Members that may be similar share a group. A group is compared in square
blocks, so that a group of any size is spread over tasks, and each block
returns one row per linked member: how many others it is linked to, and the
smallest member that it reaches inside the block. Those rows keep every
connection, and their number follows the members, not the pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.session import cut_lineage

#: Rows of one part of a split group; a block compares two parts.
PART_ROWS = 1024


def in_blocks(members: DataFrame, group: str, part_rows: int = PART_ROWS) -> DataFrame:
    """Deals ``members`` (with a column ``id``) to blocks that cover every pair
    of a ``group`` once. Groups of one member are left out."""
    sizes = members.groupBy(group).count().where("count > 1")
    parts = F.ceil(F.col("count") / part_rows).cast("int")
    dealt = (
        members.join(sizes, group)
        .withColumn("parts", parts)
        .withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    )
    low, high = F.least("part", "other"), F.greatest("part", "other")
    block = F.xxhash64(group, low, high)
    return dealt.withColumn("block", block).withColumn("across", low != high).drop(
        group, "count", "parts", "other"
    )


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows of each ``key`` that has several, from batches sorted by it."""
    held: list[pa.RecordBatch] = []

    def held_rows() -> Iterator[pa.Table]:
        if sum(part.num_rows for part in held) > 1:
            yield pa.Table.from_batches(held)

    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        ends = np.r_[starts[1:], len(keys)]
        first = 0
        if held and held[0].column(key)[0].as_py() == keys[0]:
            held.append(batch.slice(0, ends[0]))
            first = 1
        if first == len(starts):
            continue
        yield from held_rows()
        for i in first + np.flatnonzero(ends[first:-1] - starts[first:-1] > 1):
            yield pa.Table.from_batches([batch.slice(starts[i], ends[i] - starts[i])])
        held = [batch.slice(starts[-1])]
    yield from held_rows()


def reached(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix the first row that it reaches."""
    n = len(linked)
    label = np.arange(n)
    while True:
        least = np.minimum(label, np.where(linked, label[None, :], n).min(axis=1))
        least = least[least]
        if np.array_equal(least, label):
            return label
        label = least


def links_in_blocks(
    dealt: DataFrame, similar: Callable[[pa.Table], np.ndarray]
) -> DataFrame:
    """Rows ``(id, root, links)`` of linked members from rows with ``block``.

    ``similar`` takes a block's rows and returns a boolean matrix. Where a
    column ``across`` is true, only pairs of different ``part`` count. With a
    column ``copies``, a link counts that many members.
    """
    named = set(dealt.columns)

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches, "block"):
            rows = rows.combine_chunks()
            ids = rows["id"].to_numpy()
            linked = similar(rows)
            linked &= ids[:, None] != ids[None, :]
            if "across" in named and rows["across"][0].as_py():
                part = rows["part"].to_numpy()
                linked &= part[:, None] != part[None, :]
            some = linked.any(axis=1)
            if not some.any():
                continue
            linked, ids = linked[some][:, some], ids[some]
            order = np.argsort(ids, kind="stable")
            linked, ids = linked[order][:, order], ids[order]
            copies = rows["copies"].to_numpy()[some][order] if "copies" in named else np.ones(len(ids), np.int64)
            counts = np.where(linked, copies[None, :], 0).sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids), pa.array(ids[reached(linked)]), pa.array(counts.astype(np.int64))],
                names=["id", "root", "links"],
            )

    return (
        dealt.repartition("block")
        .sortWithinPartitions("block")
        .mapInArrow(links, "id long, root long, links long")
    )


def components(edges: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in ``edges`` ``(id, root)``: the
    smallest id that it reaches.

    Alternates two steps until nothing changes: each id hands its larger
    neighbours to its smallest neighbour, then its smaller ones. The number of
    rounds grows with the logarithm of the longest chain, and each round
    leaves no more edges than before.
    """
    pairs = edges.where("id != root").select(
        F.greatest("id", "root").alias("a"), F.least("id", "root").alias("b")
    )
    pairs = cut_lineage(pairs.distinct())
    before = None
    while True:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        least = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = (
            larger.join(least, "a")
            .select(F.explode(F.array(F.struct("a", "low"), F.struct(F.col("b").alias("a"), "low"))).alias("e"))
            .select(F.col("e.a").alias("a"), F.col("e.low").alias("b"))
            .where("a != b")
        )
        pairs = cut_lineage(smaller.distinct())
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = pairs.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return pairs.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)


def between_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The same rows, sorted by ``key``, in tables that never split a key."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        last = int(np.flatnonzero(keys != keys[-1])[-1]) + 1 if keys[0] != keys[-1] else 0
        if held and (last or held[0].column(key)[0].as_py() != keys[0]):
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held = []
        elif last:
            yield pa.Table.from_batches([batch.slice(0, last)])
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held)

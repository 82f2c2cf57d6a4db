"""Approximate nearest neighbours with a small-world graph for each shard.

Distinct vectors are dealt to shards of bounded size. A shard's vectors form a
hierarchy of levels, each an eighth of the one below, and each level is a graph
stored as a flat array of neighbours: close ones in different directions, and
close ones among the sparser levels as longer links. A query walks from the top
level down, keeping a beam of the best vectors met; the best of all shards are
merged. Queries are compared with whole shards' graphs as a stream, so a shard
is held once, however many queries there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.llm.lattice_dedup import by_length, unit_vectors
from tillcast.llm.tables import stored
from tillcast.llm.words import binaries
from tillcast.session import ship_code

RATIO = 8
SMALLEST = 32
OUTWARD, LINKS = 16, 32


def levels_of(count: int) -> list[int]:
    """Sizes of a shard's levels, from all its vectors to a few."""
    sizes = [count]
    while sizes[-1] > SMALLEST:
        sizes.append(-(-sizes[-1] // RATIO))
    return sizes


def neighbours(units: np.ndarray, sizes: list[int]) -> np.ndarray:
    """Neighbours of each vector in a level of ``sizes[0]`` vectors, -1 where there are fewer."""
    count = sizes[0]
    out = np.full((count, LINKS), -1, np.int32)
    forward = []
    for low in range(0, count, 256):
        some = np.arange(low, min(low + 256, count))
        near = units[some] @ units[:count].T
        near[np.arange(len(some)), some] = -np.inf
        # The closest of this level, and some of each sparser one.
        picked = []
        for size, most in zip(sizes, [24, *[8] * len(sizes)], strict=False):
            most = min(most, size)
            picked.append(np.argpartition(-near[:, :size], most - 1, axis=1)[:, :most])
        picked = np.sort(np.concatenate(picked, axis=1), axis=1)
        score = np.take_along_axis(near, picked, axis=1)
        score[:, 1:][picked[:, 1:] == picked[:, :-1]] = -np.inf
        order = np.argsort(-score, axis=1, kind="stable")
        picked, score = np.take_along_axis(picked, order, axis=1), np.take_along_axis(score, order, axis=1)
        vectors = units[picked]
        between = vectors @ vectors.transpose(0, 2, 1)
        kept = np.zeros(picked.shape, bool)
        for j in range(picked.shape[1]):
            # A link is of use unless a closer neighbour leads the same way.
            covered = (kept[:, :j] & (between[:, j, :j] >= score[:, j, None])).any(axis=1)
            kept[:, j] = ~covered & (kept.sum(axis=1) < OUTWARD) & np.isfinite(score[:, j])
        kept[:, :4] |= np.isfinite(score[:, :4])
        row, column = np.nonzero(kept)
        forward.append(np.stack([some[row], picked[row, column]]))
    start, end = np.concatenate(forward, axis=1)
    # Own links first, then those of others back to them, spread by a hash of the pair.
    starts, ends = np.r_[start, end], np.r_[end, start]
    back = np.repeat([0, 1], len(start))
    pairs, first = np.unique(starts.astype(np.int64) * count + ends, return_index=True)
    starts, ends, back = starts[first], ends[first], back[first]
    order = np.lexsort([pairs * 2654435761 % (1 << 32), back, starts])
    starts, ends = starts[order], ends[order]
    begin = np.flatnonzero(np.r_[True, starts[1:] != starts[:-1]]) if len(starts) else np.empty(0, int)
    place = np.arange(len(starts)) - np.repeat(begin, np.diff(np.r_[begin, len(starts)]))
    fits = place < LINKS
    out[starts[fits], place[fits]] = ends[fits]
    return out


def walk(units: np.ndarray, links: np.ndarray, queries: np.ndarray, entries: np.ndarray, beam: int) -> np.ndarray:
    """The best vectors met from ``entries`` for each query, best first, -1 where there are fewer."""
    count, rows = len(links), np.arange(len(queries))
    seen = np.zeros((len(queries), count + 1), bool)
    seen[:, count] = True  # where no neighbour is
    seen[rows[:, None], entries] = True
    ids = np.full((len(queries), beam), count)
    ids[:, : entries.shape[1]] = entries[:, :beam]
    score = np.full(ids.shape, -np.inf)
    known = ids < count
    score[known] = np.einsum("ij,ij->i", units[ids[known]], queries[np.nonzero(known)[0]])
    done = ~known
    while True:
        open_score = np.where(done, -np.inf, score)
        best = open_score.argmax(axis=1)
        active = np.flatnonzero(np.isfinite(open_score[rows, best]))
        if not len(active):
            break
        done[active, best[active]] = True
        next_ids = links[ids[active, best[active]]].astype(np.int64)
        next_ids[next_ids < 0] = count
        new = ~seen[active[:, None], next_ids]
        seen[active[:, None], next_ids] = True
        vectors = units[np.minimum(next_ids, count - 1)]
        next_score = np.where(new, (vectors @ queries[active][:, :, None])[:, :, 0], -np.inf)
        every = np.concatenate([score[active], next_score], axis=1)
        top = np.argpartition(-every, beam - 1, axis=1)[:, :beam]
        score[active] = np.take_along_axis(every, top, axis=1)
        ids[active] = np.take_along_axis(np.concatenate([ids[active], next_ids], axis=1), top, axis=1)
        done[active] = np.take_along_axis(np.concatenate([done[active], ~new], axis=1), top, axis=1)
    order = np.argsort(-score, axis=1, kind="stable")
    ids = np.where(np.isfinite(score), ids, -1)
    return np.take_along_axis(ids, order, axis=1)


def search(units: np.ndarray, graphs: list[np.ndarray], queries: np.ndarray, beam: int) -> np.ndarray:
    top = len(graphs[-1])
    found = np.repeat(np.arange(top)[None], len(queries), axis=0)
    for level in reversed(range(len(graphs))):
        width = max(beam, top) if level == 0 else max(SMALLEST // 2, 1)
        entries = found[:, : min(width, 8) if level < len(graphs) - 1 else width]
        entries = np.where(entries < 0, entries[:, :1], entries)
        found = walk(units, graphs[level], queries, np.sort(entries, axis=1)[:, : len(graphs[level])], width)
    return found


def usable(vectors: DataFrame) -> DataFrame:
    """``(vec_id, length, same, values)`` of vectors that can be compared."""
    rows = vectors.where("vec_id is not null and size(embedding) > 0").select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector")
    )

    def plain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in by_length(whole, "vector"):
                good, units = unit_vectors(batch.column("vector"))
                values = [unit.tobytes() for unit in units + 0.0]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id").take(pa.array(good)), pa.array([units.shape[1]] * len(good), pa.int32()),
                     binaries(blake2b(v, digest_size=16).digest() for v in values), binaries(values)],
                    names=["vec_id", "length", "same", "values"],
                )

    return rows.mapInArrow(plain, "vec_id long, length int, same binary, values binary")


def indexed(vectors: DataFrame, k: int, shard_rows: int) -> DataFrame:
    """A row for each shard: its vectors, the smallest ids of each, and its graphs."""
    by_id = Window.partitionBy("same").orderBy("vec_id")
    few = vectors.dropDuplicates(["vec_id"]).withColumn("place", F.row_number().over(by_id)).where(F.col("place") <= k + 1)
    distinct = stored(
        few.groupBy("same", "length").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"), F.min_by("values", "vec_id").alias("values")),
        "vectors-distinct",
    )
    shards = max(1, -(-distinct.count() // shard_rows))
    schema = "shard int, length int, ids array<array<long>>, values binary, graphs array<binary>"

    def build(table: pa.Table) -> pa.Table:
        table = table.sort_by("same")  # a digest, so any first part is a random one
        length = table["length"][0].as_py()
        units = np.frombuffer(b"".join(table["values"].to_pylist())).reshape(-1, length)
        sizes = levels_of(len(units))
        graphs = [neighbours(units, sizes[i:]).tobytes() for i in range(len(sizes))]
        row = {"shard": table["shard"][0].as_py(), "length": length, "ids": table["ids"].to_pylist(),
               "values": units.tobytes(), "graphs": graphs}
        return pa.Table.from_pylist([row], pa.schema([
            ("shard", pa.int32()), ("length", pa.int32()), ("ids", pa.list_(pa.list_(pa.int64()))),
            ("values", pa.binary()), ("graphs", pa.list_(pa.binary())),
        ]))

    shard = F.pmod(F.xxhash64("same"), F.lit(shards)).cast("int")
    return stored(distinct.withColumn("shard", shard).groupBy("shard", "length").applyInArrow(build, schema), "vectors-index")


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int = 5, beam: int = 128, shard_rows: int = 4096
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` vectors of largest cosine
    found for each of ``queries``, its own id left out.

    Both tables have ``vec_id`` and ``embedding``. Equal scores go to the
    smaller vec_id. Vectors that are null, empty, zero or hold null or
    non-finite components take no part, nor do rows without a vec_id; rows that
    repeat a vec_id count once. Only vectors of one length are compared.
    """
    ship_code()
    index = indexed(usable(vectors), k, shard_rows)
    asked = usable(queries).dropDuplicates(["vec_id"]).select("vec_id", "length", "values")
    nothing = {"ids": "array<array<long>>", "graphs": "array<binary>"}
    # Two numbers for each shard of thousands of vectors.
    asked = asked.join(F.broadcast(index.select("shard", "length")), "length").select(
        "shard", "length", F.col("vec_id").alias("query_id"), *[F.lit(None).cast(t).alias(c) for c, t in nothing.items()], "values"
    )
    shards = index.select("shard", "length", F.lit(None).cast("long").alias("query_id"), *nothing, "values")

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            query_ids = batch.column("query_id")
            places = [i for i in range(batch.num_rows) if not query_ids[i].is_valid]
            for low, high in zip([0, *places], [*places, batch.num_rows], strict=True):
                if low < high and not query_ids[low].is_valid:
                    row = batch.slice(low, 1).to_pylist()[0]
                    units = np.frombuffer(row["values"]).reshape(-1, row["length"])
                    graphs = [np.frombuffer(g, np.int32).reshape(-1, LINKS) for g in row["graphs"]]
                    ids = row["ids"]
                    low += 1
                for start in range(low, high, 256):
                    some = batch.slice(start, min(256, high - start))
                    wanted = np.frombuffer(b"".join(some.column("values").to_pylist())).reshape(some.num_rows, -1)
                    found = search(units, graphs, wanted, beam)[:, : k + 1]
                    out = [
                        (query, vec_id, score)
                        for query, vector, row in zip(some.column("query_id").to_pylist(), wanted, found, strict=True)
                        for at in row[row >= 0]
                        for score in (float(units[at] @ vector),)
                        for vec_id in ids[at]
                        if vec_id != query
                    ]
                    columns = list(zip(*out, strict=True)) or [(), (), ()]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.float64())],
                        names=["query_id", "vec_id", "score"],
                    )

    found = (
        shards.unionByName(asked)
        .repartition("shard", "length")
        .sortWithinPartitions("shard", "length", F.col("query_id").asc_nulls_first())
        .mapInArrow(answer, "query_id long, vec_id long, score double")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )

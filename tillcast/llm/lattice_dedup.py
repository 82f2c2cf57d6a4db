"""Near-duplicate vectors of one label, by lattice hashing.

Random projections take each vector to points of eight dimensions, which are
decoded to the nearest points of the E8 lattice. The cells of two such points
name a bucket, in several tables. A vector also goes to the cells next to its
own that it lies closest to. Members of a bucket are compared by vectors of
one byte a component; those connected that way are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.groups import components, in_blocks, links_in_blocks
from tillcast.llm.tables import stored
from tillcast.llm.words import SPREAD, binaries, mixed
from tillcast.session import ship_code

#: What rounding components to one byte can change in a cosine, amply.
ROUNDING = 0.03


def shortest_points() -> np.ndarray:
    """The 240 points of E8 next to its origin."""
    whole = []
    for (i, j), (a, b) in product(combinations(range(8), 2), product((-1, 1), repeat=2)):
        point = np.zeros(8)
        point[i], point[j] = a, b
        whole.append(point)
    halves = [signs for signs in product((-0.5, 0.5), repeat=8) if sum(signs) % 2 == 0]
    return np.array([*whole, *halves])


def nearest_point(points: np.ndarray) -> np.ndarray:
    """The nearest point of E8 to each row: integers of even sum, or those moved by a half."""

    def even(rows: np.ndarray) -> np.ndarray:
        near = np.rint(rows)
        off = rows - near
        odd = np.flatnonzero(near.sum(axis=1) % 2)
        worst = np.abs(off[odd]).argmax(axis=1)
        near[odd, worst] += np.where(off[odd, worst] >= 0, 1, -1)
        return near

    whole, half = even(points), even(points - 0.5) + 0.5
    closer = ((points - whole) ** 2).sum(axis=1) <= ((points - half) ** 2).sum(axis=1)
    return np.where(closer[:, None], whole, half)


def unit_vectors(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Rows whose vectors can be compared, and those vectors as unit rows of
    doubles. All vectors of ``column`` must be of one length."""
    values = np.array([v if v is not None else np.nan for v in column.flatten().to_pylist()], np.float64)
    vectors = values.reshape(len(column), -1)
    # Scaled by the largest component first, so that squares stay finite.
    largest = np.abs(vectors).max(axis=1, initial=0)
    good = np.flatnonzero(np.isfinite(vectors).all(axis=1) & (largest > 0))
    vectors = vectors[good] / largest[good, None]
    return good, vectors / np.linalg.norm(vectors, axis=1)[:, None]


def by_length(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Rows of ``batch`` with vectors of one length at a time, without null or empty ones."""
    lengths = np.array([len(v) if v.is_valid else 0 for v in batch.column(column)], np.int64)
    for length in np.unique(lengths[lengths > 0]):
        yield batch.take(pa.array(np.flatnonzero(lengths == length)))


def cells(vectors: np.ndarray, table: int, probes: int, scale: float) -> np.ndarray:
    """The bucket of each vector in ``table``, then those of ``probes`` neighbours."""
    draws = np.random.default_rng([table, vectors.shape[1]])
    width = max(vectors.shape[1], 16)
    axes = np.linalg.qr(draws.standard_normal((width, 16)))[0][: vectors.shape[1]]
    points = vectors @ axes * (scale * np.sqrt(width / 64)) + draws.random(16)
    found, moves, gains = [], [], []
    steps = shortest_points()
    for half in (points[:, :8], points[:, 8:]):
        near = nearest_point(half)
        found.append(near)
        gain = (half - near) @ steps.T
        best = np.argpartition(-gain, probes, axis=1)[:, :probes]
        moves.append(steps[best])
        gains.append(np.take_along_axis(gain, best, axis=1))
    own = np.concatenate(found, axis=1)
    moved = np.repeat(own[:, None], 2 * probes, axis=1)
    moved[:, :probes, :8] += moves[0]
    moved[:, probes:, 8:] += moves[1]
    best = np.argsort(-np.concatenate(gains, axis=1), axis=1, kind="stable")[:, :probes]
    moved = np.take_along_axis(moved, best[:, :, None], axis=1)
    every = np.concatenate([own[:, None], moved], axis=1)
    odds = mixed(np.arange(1, 17, dtype=np.uint64) + np.uint64(16 * table)) | np.uint64(1)
    return mixed(((2 * every).astype(np.int64).view(np.uint64) * odds).sum(axis=2, dtype=np.uint64))


def similar_bytes(least: float):
    """Finds pairs whose cosine may reach ``least``, from rounded components."""

    def similar(rows: pa.Table) -> np.ndarray:
        marks = np.frombuffer(b"".join(rows["marks"].to_pylist()), np.int8).reshape(rows.num_rows, -1)
        marks = marks.astype(np.float32)
        marks /= np.linalg.norm(marks, axis=1)[:, None]
        return marks @ marks.T >= least - ROUNDING

    return similar


def similar_vectors(least: float):
    """Finds pairs whose cosine in double precision is ``least`` or more."""

    def similar(rows: pa.Table) -> np.ndarray:
        _, vectors = unit_vectors(rows["vector"].chunk(0))
        return vectors @ vectors.T >= least

    return similar


def similar_embeddings(
    vectors: DataFrame, least: float = 0.93, tables: int = 8, probes: int = 4, scale: float = 3.2
) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for each vector of ``vectors``
    ``(vec_id, embedding, label)``.

    Vectors of one label, not null, link where their cosine is ``least`` or
    more. ``n_links`` counts the others linked directly, ``component_id`` is
    the smallest vec_id reachable by links, ``kept`` marks one vector of each
    component. ``scale`` is the size of the projected points in lattice units.

    Vectors that are null, empty, zero or hold null or non-finite components
    link with nothing, as do vectors of different lengths. Rows without a
    vec_id are left out; rows that repeat one are one vector.
    """
    ship_code()
    rows = vectors.where("vec_id is not null").select(
        F.col("vec_id").cast("long").alias("id"),
        F.col("label").cast("long").alias("label"),
        F.col("embedding").cast("array<double>").alias("vector"),
    )
    usable = rows.where("label is not null and size(vector) > 0")

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in by_length(whole, "vector"):
                good, units = unit_vectors(batch.column("vector"))
                labels = batch.column("label").to_numpy()[good]
                same = [
                    blake2b(unit.tobytes(), digest_size=16, salt=int(label).to_bytes(8, "little", signed=True)).digest()
                    for unit, label in zip(units + 0.0, labels, strict=True)
                ]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(good)), binaries(same)], names=["id", "same"]
                )

    same = stored(usable.mapInArrow(digests, "id long, same binary").distinct(), "vector-digests")
    copies = stored(
        same.groupBy("same").agg(F.min("id").alias("first"), F.count("*").alias("copies")), "vector-copies"
    )
    single = stored(
        usable.join(copies.select(F.col("first").alias("id"), "copies"), "id").dropDuplicates(["id"]), "vector-single"
    )

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in by_length(whole, "vector"):
                _, units = unit_vectors(batch.column("vector"))
                marks = np.rint(units / np.abs(units).max(axis=1)[:, None] * 127).astype(np.int8)
                marks = binaries([row.tobytes() for row in marks])
                salt = mixed(batch.column("label").to_numpy().view(np.uint64) * SPREAD + np.uint64(units.shape[1]))
                for table in range(tables):
                    for cell in cells(units, table, probes, scale).T:
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(mixed(cell ^ salt).view(np.int64)), batch.column("id"), marks],
                            names=["bucket", "id", "marks"],
                        )

    bucketed = stored(single.mapInArrow(hashed, "bucket long, id long, marks binary"), "vector-buckets")
    maybe = links_in_blocks(in_blocks(bucketed, "bucket"), similar_bytes(least))
    members = single.join(components(maybe.select("id", "root")), "id").select("id", "component", "vector", "copies")
    links = stored(links_in_blocks(in_blocks(members, "component"), similar_vectors(least)), "vector-links")

    linked = links.groupBy(F.col("id").alias("first")).agg(F.sum("links").alias("links"))
    grouped = same.join(copies, "same").join(linked, "first", "left")
    counted = grouped.groupBy("id").agg(
        F.sum(F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    reach = components(links.select("id", "root").unionByName(grouped.select("id", F.col("first").alias("root"))))
    component = F.coalesce("component", "id")
    return (
        rows.select("id")
        .distinct()
        .join(reach, "id", "left")
        .join(counted, "id", "left")
        .select(
            F.col("id").alias("vec_id"),
            F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            component.alias("component_id"),
            (component == F.col("id")).alias("kept"),
        )
    )

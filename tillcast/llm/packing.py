"""Packs tokenised documents into training sequences, by harmonic classes.

Documents are cut into pieces whose lengths are whole parts of a sequence: a
half, a third, a quarter and so on, rounded down, always the longest that
fits. Pieces of one length form a class, and a sequence takes a fixed number
of them, so each task can place its pieces once it knows how many come before
its own. What does not fill a sequence, less than one sequence for each class,
is joined and cut anew into full sequences and ones whose length is a power of
two.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.llm.byte_bpe import Codec
from tillcast.llm.tables import stored
from tillcast.llm.words import binaries
from tillcast.session import ship_code

def class_lengths(capacity: int) -> np.ndarray:
    """Lengths of a whole, a half, a third ... of a sequence, ascending."""
    return np.unique(capacity // np.arange(1, capacity + 1))


def cuts(length: int, lengths: np.ndarray) -> list[int]:
    """Piece lengths of a document, each the longest that still fits."""
    whole, rest = divmod(length, int(lengths[-1]))
    out = [int(lengths[-1])] * whole
    while rest:
        out.append(int(lengths[np.searchsorted(lengths, rest, "right") - 1]))
        rest -= out[-1]
    return out


def cut_documents(docs: DataFrame, codec: Codec, end_id: int, capacity: int) -> DataFrame:
    """Pieces of documents with their ids; ``number`` counts a task's pieces of one length."""
    schema = "doc_id long, start long, length long, doc_tokens long, task long, number long, ids binary"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, lengths = codec.ids(), class_lengths(capacity)
        end = np.array([end_id], "<u4")
        placed = dict.fromkeys(lengths.tolist(), 0)
        task = TaskContext.get().partitionId()
        for batch in batches:
            for low in range(0, batch.num_rows, 256):
                some = batch.slice(low, 256)
                rows = []
                for doc_id, text in zip(some.column(0).to_pylist(), some.column(1).to_pylist(), strict=True):
                    ids = np.r_[ids_of(text), end].astype("<u4").tobytes()
                    start = 0
                    for length in cuts(len(ids) // 4, lengths):
                        piece = ids[4 * start : 4 * (start + length)]
                        rows.append((doc_id, start, length, len(ids) // 4, task, placed[length], piece))
                        placed[length] += 1
                        start += length
                columns = list(zip(*rows, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(column, pa.int64()) for column in columns[:6]), binaries(columns[6])],
                    names=[part.split()[0] for part in schema.split(", ")],
                )

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(cut, schema)


def refilled(capacity: int, first: int):
    """Joins pieces and cuts them anew into sequences from number ``first``."""

    def refill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in batch.to_pylist()]
        left = sum(row["length"] for row in rows)
        sequence, filled, out = first, 0, []
        room = capacity if left >= capacity else 1 << max(left.bit_length() - 1, 0)
        for row in rows:
            done = 0
            while done < row["length"]:
                take = min(row["length"] - done, room - filled)
                out.append(
                    row | {"start": row["start"] + done, "length": take, "ids": row["ids"][4 * done : 4 * (done + take)],
                           "sequence_id": sequence, "offset": filled}
                )
                done, filled, left = done + take, filled + take, left - take
                if filled == room:
                    sequence, filled = sequence + 1, 0
                    room = capacity if left >= capacity else 1 << max(left.bit_length() - 1, 0)
        if out:
            yield pa.RecordBatch.from_pylist(
                out,
                pa.schema([(name, pa.binary() if name == "ids" else pa.int64()) for name in PACKED]),
            )

    return refill


PACKED = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids")


def packed(docs: DataFrame, codec: Codec, end_id: int = 1, capacity: int = 2048) -> DataFrame:
    """``(doc_id, start, length, doc_tokens, sequence_id, offset, ids)``: every
    piece of every document of ``docs`` and its place in a sequence.

    A document is its text's ids and ``end_id``; ``ids`` holds a piece's ids as
    little-endian unsigned 32-bit integers, ``start`` the number of its
    document's ids before it. Every row is packed, repeated and null doc_ids
    included; a null or empty text is just the end id.
    """
    ship_code()
    pieces = stored(cut_documents(docs, codec, end_id, capacity), "pieces")
    in_class = Window.partitionBy("length").orderBy("task")
    counts = pieces.groupBy("length", "task").agg(F.count("*").alias("count"))
    before = stored(
        counts.select("length", "task", (F.sum("count").over(in_class) - F.col("count")).alias("before")), "pieces-before"
    )
    totals = dict(pieces.groupBy("length").count().collect())  # a row for each class
    base, first = {}, 0
    for length in sorted(totals):
        base[length] = first
        first += totals[length] // (capacity // length)
    classes = docs.sparkSession.createDataFrame(
        [(length, capacity // length, totals[length], base[length]) for length in base],
        "length long, fits long, total long, base long",
    )
    placed = (
        pieces.join(before, ["length", "task"])
        .join(F.broadcast(classes), "length")
        .withColumn("index", F.col("before") + F.col("number"))
        .withColumn("full", F.expr("index < total - total % fits"))
    )
    full = placed.where("full").select(
        "doc_id", "start", "length", "doc_tokens",
        F.expr("base + index div fits").alias("sequence_id"),
        F.expr("index % fits * length").alias("offset"),
        "ids",
    )
    # Less than one sequence for each class, whatever the input's size.
    rest = placed.where("not full").select("doc_id", "start", "length", "doc_tokens", "ids", "index")
    rest = rest.repartition(1).sortWithinPartitions(F.desc("length"), "index").mapInArrow(
        refilled(capacity, first),
        "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary",
    )
    return full.unionByName(rest)

"""Join of documents whose sets of word 5-grams are similar, by chosen paths.

Every document's set takes part in several runs. In a run it chooses a few of
its n-grams by a shared hash function, so that similar sets tend to choose the
same ones, and goes into the bucket of each. A bucket that is still large is
split again by further chosen n-grams of its members. Members of a bucket are
compared by small sketches; documents connected that way are then compared
exactly. Documents with equal sets are compared once and counted as copies.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.groups import components, in_blocks, links_in_blocks
from tillcast.llm.tables import stored
from tillcast.llm.words import WordHashes, binaries, mixed, ngram_hashes, with_text
from tillcast.session import cut_lineage, ship_code

BINS = 64
#: Steps of the longest paths.
STEPS = 2


def shared_in_run(levels: int) -> float:
    """Least chance that two sets at the threshold share a path of ``levels``
    steps in one run: on average they share one choice at each step."""
    chance = 1.0
    for _ in range(levels):
        chance = 1 - math.exp(-chance)
    return chance


def ngram_set(text: bytes, known: WordHashes, n: int) -> np.ndarray:
    """Sorted distinct n-gram hashes; a shorter text is a single n-gram."""
    words = known.of(text.split())
    return np.unique(ngram_hashes(words, min(n, max(len(words), 1))))


def sketch(tokens: np.ndarray) -> bytes:
    """One byte for each of 64 equal ranges of hashes: that of its least token, or 0."""
    first = np.searchsorted(tokens, np.arange(BINS, dtype=np.uint64) << np.uint64(58))
    least = tokens[np.minimum(first, len(tokens) - 1)]
    filled = (first < len(tokens)) & (least >> np.uint64(58) == np.arange(BINS, dtype=np.uint64))
    return np.where(filled, least % np.uint64(255) + np.uint64(1), 0).astype(np.uint8).tobytes()


def chosen(paths: np.ndarray, tokens: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Paths one step longer, and the position of the path that each extends.

    On each path a token is taken with the chance ``1 / (threshold * size)``,
    by a hash that depends on path and token alone.
    """
    bound = 2.0**64 / (threshold * len(tokens))
    bound = np.uint64(bound) if bound < 2.0**64 else np.uint64(2**64 - 1)
    longer, parents = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    step = max(1, (1 << 20) // max(1, len(paths)))
    for start in range(0, len(tokens), step):
        hashes = mixed(paths[:, None] + tokens[None, start : start + step])
        parent, token = np.nonzero(hashes <= bound)
        longer.append(mixed(hashes[parent, token] + np.uint64(1)))
        parents.append(parent)
    return np.concatenate(longer), np.concatenate(parents)


def similar_sketches(threshold: float):
    """Finds pairs that may reach ``threshold``: four deviations are allowed
    for the error of an estimate from few bins."""

    def similar(rows: pa.Table) -> np.ndarray:
        marks = np.frombuffer(b"".join(rows["sketch"].to_pylist()), np.uint8).reshape(-1, BINS)
        size = rows["size"].to_numpy()
        near = np.minimum(size[:, None], size[None, :]) >= threshold * np.maximum(size[:, None], size[None, :])
        filled = marks > 0
        for start in range(0, len(marks), 32):
            some = slice(start, start + 32)
            either = (filled[some, None] | filled[None]).sum(axis=2)
            equal = ((marks[some, None] == marks[None]) & filled[None]).sum(axis=2)
            error = 4 * np.sqrt(threshold * (1 - threshold) / either)
            near[some] &= equal / either >= threshold - error
        return near

    return similar


def similar_sets(threshold: float):
    """Finds pairs whose exact Jaccard similarity is ``threshold`` or more."""

    def similar(rows: pa.Table) -> np.ndarray:
        sets = [np.frombuffer(tokens, np.uint64) for tokens in rows["tokens"].to_pylist()]
        size = np.array([len(tokens) for tokens in sets])
        owner = np.repeat(np.arange(len(sets)), size)
        _, term, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        shared = count[term] > 1
        owner, term = owner[shared], (np.cumsum(count > 1) - 1)[term[shared]]
        order = np.argsort(term, kind="stable")
        owner, term = owner[order], term[order]
        common = np.zeros((len(sets), len(sets)), np.float32)
        width = 4096
        for low in range(0, int(term[-1]) + 1 if len(term) else 0, width):
            start, end = np.searchsorted(term, [low, low + width])
            has = np.zeros((len(sets), min(width, int(term[-1]) + 1 - low)), np.float32)
            has[owner[start:end], term[start:end] - low] = 1
            common += has @ has.T
        union = size[:, None] + size[None, :] - common.astype(np.float64)
        return common / union >= threshold

    return similar


def steps_after(paths: np.ndarray, tokens: np.ndarray, threshold: float) -> list[np.ndarray]:
    """The paths one step longer than each of ``paths``."""
    longer, parents = chosen(paths, tokens, threshold)
    order = np.argsort(parents, kind="stable")
    ends = np.searchsorted(parents[order], np.arange(1, len(paths)))
    return np.split(longer[order].view(np.int64), ends)


def document_sets(docs: DataFrame, n: int, threshold: float, runs: int) -> DataFrame:
    """Per document with words: a digest of its set, its size and sketch, its
    paths of one step, and for each of them those of two."""
    kinds = {"id": pa.int64(), "same": pa.binary(), "size": pa.int64(), "sketch": pa.binary(),
             "paths": pa.list_(pa.int64()), "longer": pa.list_(pa.list_(pa.int64()))}

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        seeds = mixed(np.arange(1, runs + 1, dtype=np.uint64))
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                tokens = ngram_set(text, known, n)
                if len(tokens):
                    paths, _ = chosen(seeds, tokens, threshold)
                    same = blake2b(tokens.tobytes(), digest_size=16).digest()
                    longer = steps_after(paths, tokens, threshold) if len(paths) else []
                    rows.append((doc_id, same, len(tokens), sketch(tokens), paths.view(np.int64), longer))
            columns = zip(*rows, strict=True) if rows else [()] * len(kinds)
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(columns, kinds.values(), strict=True)], names=list(kinds)
            )

    return with_text(docs.where("doc_id is not null"), "doc_id").mapInArrow(
        sets, "id long, same binary, size long, sketch binary, paths array<long>, longer array<array<long>>"
    )


def buckets(sets: DataFrame, bucket_rows: int) -> DataFrame:
    """Rows ``(bucket, id, size, sketch, last)``: the bucket of each path of one
    step if it is small, else those of the two-step paths that go on from it,
    which are ``last``."""
    path = F.explode(F.arrays_zip("paths", "longer")).alias("path")
    rows = sets.select(path, "id", "size", "sketch").select(
        F.col("path.paths").alias("bucket"), F.col("path.longer").alias("longer"), "id", "size", "sketch"
    )
    large = rows.groupBy("bucket").count().where(F.col("count") > bucket_rows)
    large = cut_lineage(large.select("bucket", F.lit(True).alias("last")))
    marked = rows.join(large, "bucket", "left").withColumn("last", F.coalesce("last", F.lit(False)))
    into = F.when(F.col("last"), F.col("longer")).otherwise(F.array("bucket"))
    return marked.select(F.explode(into).alias("bucket"), "id", "size", "sketch", "last")


def similar_documents(
    docs: DataFrame,
    n: int = 5,
    threshold: float = 0.8,
    recall: float = 0.99999,
    bucket_rows: int = 256,
) -> DataFrame:
    """``(doc_id, class_id, n_links, kept)`` for each document of ``docs``.

    ``class_id`` is the smallest doc_id reachable by links, ``n_links`` the
    number of other documents linked directly, ``kept`` marks one document of
    each class. ``recall`` sets the number of runs from the chance that one run
    finds a pair at the threshold by its longest paths.

    Rows without a doc_id are left out. Rows that repeat a doc_id are one
    document, linked through each of its texts. A text without words links
    with nothing; one of fewer than ``n`` words only with texts of the same words.
    """
    ship_code()
    runs = math.ceil(math.log(1 - recall) / math.log(1 - shared_in_run(STEPS)))
    sets = stored(document_sets(docs, n, threshold, runs), "ngram-sets")
    copies = sets.select("id", "same").distinct().groupBy("same").agg(
        F.min("id").alias("first"), F.count("*").alias("copies")
    )
    copies = stored(copies, "ngram-copies")
    firsts = copies.select(F.col("first").alias("id"), "same")
    single = sets.join(firsts, ["id", "same"], "left_semi").dropDuplicates(["id", "same"])

    found = stored(buckets(stored(single.drop("same"), "ngram-single"), bucket_rows), "ngram-buckets")
    near = similar_sketches(threshold)
    small = found.where("not last").withColumnRenamed("bucket", "block")
    maybe = links_in_blocks(small, near).unionByName(
        links_in_blocks(in_blocks(found.where("last"), "bucket"), near)
    )
    together = components(maybe.select("id", "root"))

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            sets_ = [ngram_set(text, known, n).tobytes() for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("component"), binaries(sets_)],
                names=["id", "component", "tokens"],
            )

    members = (
        with_text(docs, F.col("doc_id").alias("id"))
        .join(together, "id")
        .select("id", "component", "text")
        .mapInArrow(tokens, "id long, component long, tokens binary")
        .join(copies.select(F.col("first").alias("id"), "copies"), "id")
    )
    links = stored(links_in_blocks(in_blocks(members, "component"), similar_sets(threshold)), "ngram-links")

    grouped = sets.select("id", "same").distinct().join(copies, "same")
    linked = links.groupBy(F.col("id").alias("first")).agg(F.sum("links").alias("links"))
    counted = (
        grouped.join(linked, "first", "left")
        .groupBy("id")
        .agg(F.sum(F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    )
    classes = components(links.select("id", "root").unionByName(grouped.select("id", F.col("first").alias("root"))))
    return (
        docs.where("doc_id is not null")
        .select(F.col("doc_id").cast("long").alias("id"))
        .distinct()
        .join(classes, "id", "left")
        .join(counted, "id", "left")
        .select(
            F.col("id").alias("doc_id"),
            F.coalesce("component", "id").alias("class_id"),
            F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            (F.coalesce("component", "id") == F.col("id")).alias("kept"),
        )
    )

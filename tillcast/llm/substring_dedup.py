"""Removes passages that an earlier document holds, by prefix-partitioned suffix trees.

A window is a run of words of fixed length; it is removed if its words also
start somewhere in a document with a smaller doc_id. Every window start is a
suffix of its text. Suffixes are dealt to groups by a prefix, so that equal
windows meet. In each group the suffixes are ranked by ever longer beginnings,
which leads down its part of the suffix tree: those that still share a rank at
the length of a window hang under one deep inner node, a repeat, and the
smallest document below that node keeps it.

To keep groups few, the prefix of a window is its run of ``PREFIX`` words with
the least hash, wherever it lies: equal windows choose the same one, and most
windows next to each other share theirs. A prefix that only one document holds
cannot repeat and is dropped at once. One that fills more than a group may hold
is lengthened to the whole window, which leaves a single node for each key.
What repeats within a document is compared once for all its places there.
"""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.groups import between_groups
from tillcast.llm.tables import stored
from tillcast.llm.words import WordHashes, binaries, ngram_hashes
from tillcast.session import ship_code

PREFIX = 20
LAST = (1 << 63) - 1
#: Bound on the number of prefixes that are sent to all tasks.
COMMON = 10_000


def prefix_starts(prefixes: np.ndarray, window: int) -> np.ndarray:
    """For each window the position of its prefix, the first of least hash."""
    span = window - PREFIX + 1
    if len(prefixes) < span:
        return np.empty(0, np.int64)
    starts = np.arange(len(prefixes) - span + 1)
    return sliding_window_view(prefixes, span).argmin(axis=1) + starts


def with_prefixes(texts: DataFrame, window: int) -> DataFrame:
    """``(id, text_id, prefixes)``: the distinct hashes of each text's prefixes."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            found = []
            for text in batch.column("text").to_pylist():
                prefixes = ngram_hashes(known.of(text.split()), PREFIX)
                found.append(np.unique(prefixes[prefix_starts(prefixes, window)]).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(found, pa.list_(pa.int64()))], names=["id", "text_id", "prefixes"]
            )

    return texts.mapInArrow(choose, "id long, text_id binary, prefixes array<long>")


def with_repeats(single: DataFrame, shared: DataFrame) -> DataFrame:
    """The rows of ``single`` whose prefix is ``shared``, and whether it is heavy.

    Prefixes with more than a ``COMMON`` th of all shared rows, of which there
    are fewer than ``COMMON``, are marked where their rows are, so that no task
    has to take in all rows of a common passage.
    """
    total = shared.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
    common = F.col("count") * COMMON > total
    marks = F.broadcast(shared.where(common).select("prefix", "heavy"))
    marked = stored(single.join(marks, "prefix", "left"), "prefixes-marked")
    others = marked.where("heavy IS NULL").drop("heavy").join(shared.where(~common).select("prefix", "heavy"), "prefix")
    return marked.where("heavy IS NOT NULL").unionByName(others)


def places_of(runs: Iterable[tuple[Hashable, int]]) -> Iterator[tuple[Hashable, list[int]]]:
    """Each distinct run with all its places."""
    places: dict[Hashable, list[int]] = {}
    for run, place in runs:
        places.setdefault(run, []).append(place)
    return iter(places.items())


def suffixes(texts: DataFrame, window: int) -> DataFrame:
    """Suffixes of ``texts`` ``(id, text_id, text, repeated, heavy)`` whose
    prefix is ``repeated``: neighbours with one prefix as a row, with all their
    words; those of ``heavy`` prefixes one by one, with a hash of the window in
    place of words. Equal ones of a text are one row, with all their ``places``."""
    kinds = {"prefix": pa.int64(), "id": pa.int64(), "text_id": pa.binary(), "places": pa.list_(pa.int32()), "words": pa.binary()}

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows, strict=True)) or [()] * len(kinds)
        arrays = [pa.array(column, kind) for column, kind in zip(columns, kinds.values(), strict=True)]
        return pa.RecordBatch.from_arrays(arrays, names=list(kinds))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            rows = []
            for i, text_id, text, repeated, heavy in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                words = known.of(text.split())
                prefixes = ngram_hashes(words, PREFIX)
                at = prefix_starts(prefixes, window)
                chosen = prefixes[at].view(np.int64)
                small = words.astype(np.uint32)
                first = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
                end = np.r_[first[1:], len(at)]
                split = np.isin(chosen[first], heavy)
                whole = np.isin(chosen[first], repeated) & ~split
                ranges = zip(first[whole].tolist(), end[whole].tolist(), strict=True)
                for run, places in places_of((small[low : high + window - 1].tobytes(), low) for low, high in ranges):
                    rows.append((int(chosen[places[0]]), i, text_id, places, run))
                if split.any():
                    starts = np.flatnonzero(np.repeat(split, end - first))
                    hashes = ngram_hashes(words, window).view(np.int64)[starts]
                    for key, places in places_of(zip(hashes.tolist(), starts.tolist(), strict=True)):
                        rows.append((key, i, text_id, places, None))
                if len(rows) > 20_000:
                    yield batch_of(rows)
                    rows = []
            yield batch_of(rows)

    return texts.mapInArrow(cut, "prefix long, id long, text_id binary, places array<int>, words binary")


def nodes_at(words: np.ndarray, depth: int) -> np.ndarray:
    """For each suffix of ``words`` with at least ``depth`` of them (two or
    more), the number of the suffix tree's node that its first ``depth`` words
    lead to. Each step ranks suffixes by up to twice as many words."""
    rank = np.unique(words[:-1].astype(np.uint64) << np.uint64(32) | words[1:], return_inverse=True)[1]
    done = 2
    while done < depth:
        step = min(done, depth - done)
        rank = np.unique(rank[:-step] * (int(rank.max()) + 1) + rank[step:], return_inverse=True)[1]
        done += step
    return rank


def repeats_in_groups(rows: DataFrame, window: int) -> DataFrame:
    """``(text_id, starts)`` of windows that a smaller document of their group holds."""

    def descend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in between_groups(batches, "prefix"):
            ids = table["id"].to_numpy()
            runs = [np.frombuffer(run, np.uint32) for run in table["words"].to_pylist()]
            length = np.array([len(run) for run in runs])
            counts = length - window + 1
            owner = np.repeat(np.arange(len(runs)), counts)
            step = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
            node = nodes_at(np.concatenate(runs), window)[(np.cumsum(length) - length)[owner] + step]
            least = np.full(int(node.max()) + 1, LAST)
            np.minimum.at(least, node, ids[owner])
            later = ids[owner] > least[node]
            owner, step = owner[later], step[later]
            first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]]) if len(owner) else owner
            places = table["places"].combine_chunks().take(pa.array(owner[first])).to_pylist()
            starts = [np.add.outer(p, s).ravel() for p, s in zip(places, np.split(step, first[1:]), strict=False)]
            yield pa.RecordBatch.from_arrays(
                [table["text_id"].combine_chunks().take(pa.array(owner[first])), pa.array(starts, pa.list_(pa.int32()))],
                names=["text_id", "starts"],
            )

    return (
        rows.repartition("prefix").sortWithinPartitions("prefix").mapInArrow(descend, "text_id binary, starts array<int>")
    )


def without_repeats(docs: DataFrame, window: int = 50, group_rows: int = 50_000) -> DataFrame:
    """``(doc_id, text_id, n_words, n_removed, kept)`` for each row of ``docs``:
    its words left, joined by single spaces, as UTF-8 bytes. ``text_id`` is the
    MD5 digest of its text.

    Windows are judged on the texts as they come, not on what is left of them.
    Texts shorter than ``window`` words keep all. A row without a doc_id counts
    as later than all others; rows that repeat a doc_id don't remove from each
    other. Null and empty texts have no words.
    """
    ship_code()
    text = F.coalesce("text", F.lit(""))
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("id"),
        F.unhex(F.md5(text)).alias("text_id"),
        text.cast("binary").alias("text"),
    )
    chosen = stored(with_prefixes(texts.select("id", "text_id", "text"), window), "text-prefixes")
    first = stored(chosen.groupBy("text_id").agg(F.min("id").alias("first")), "text-first")
    single = chosen.join(first, (chosen.text_id == first.text_id) & (F.col("id") == F.col("first"))).select(
        "id", chosen.text_id, F.explode("prefixes").alias("prefix")
    )
    shared = (
        single.groupBy("prefix")
        .agg(F.count("*").alias("count"), F.min("id").alias("low"), F.max("id").alias("high"))
        .where("low < high")
        .select("prefix", "count", (F.col("count") > group_rows).alias("heavy"))
    )
    wanted = (
        with_repeats(single, stored(shared, "prefixes-shared"))
        .groupBy("text_id", "id")
        .agg(F.collect_set("prefix").alias("repeated"), F.collect_set(F.when(F.col("heavy"), F.col("prefix"))).alias("heavy"))
    )
    rows = stored(
        suffixes(texts.join(wanted, ["text_id", "id"]).select("id", "text_id", "text", "repeated", "heavy"), window),
        "suffixes",
    )
    heavy = rows.where("words is null").select("prefix", "id", "text_id", F.col("places").alias("starts"))
    least = heavy.groupBy("prefix").agg(F.min("id").alias("least"))
    found = repeats_in_groups(rows.where("words is not null"), window).unionByName(
        heavy.join(least, "prefix").where("id > least").select("text_id", "starts")
    )
    starts = found.groupBy("text_id").agg(F.flatten(F.collect_list("starts")).alias("starts"))
    marks = first.join(starts, "text_id", "left")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, later, starts_ in zip(*(batch.column(c).to_pylist() for c in ("text", "later", "starts")), strict=True):
                words = text.split()
                total = len(words)
                if later and total >= window:
                    words = []
                elif starts_:
                    edges = np.zeros(total + 1, np.int64)
                    at = np.unique(starts_)
                    edges[at] += 1
                    np.subtract.at(edges, at + window, 1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(edges)[:-1] == 0)]
                out.append((total, total - len(words), b" ".join(words)))
            total, removed, kept = zip(*out, strict=True) if out else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(total, pa.int64()), pa.array(removed, pa.int64()), binaries(kept)],
                names=["doc_id", "text_id", "n_words", "n_removed", "kept"],
            )

    return (
        texts.join(marks, "text_id")
        .select("doc_id", "text_id", "text", (F.col("id") > F.col("first")).alias("later"), "starts")
        .mapInArrow(remove, "doc_id long, text_id binary, n_words long, n_removed long, kept binary")
    )


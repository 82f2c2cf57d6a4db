"""Quality of texts by logistic regression on hashed word n-grams.

Words and pairs of words are hashed to weights. These are learned with
follow-the-regularised-leader updates, which keep weights of rare features at
zero, on a bounded sample of labelled texts: shards of the sample learn in
parallel from common weights and are averaged after each round.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.tables import stored
from tillcast.llm.words import WordHashes, binaries, mixed, ngram_hashes, with_text
from tillcast.session import ship_code

BITS = 18
#: Hash of any word that follows itself, whichever word it is.
REPEATED = np.uint64(1)
#: Value of the bias, large enough to matter for texts of unknown words.
BIAS = 2.0


def features(text: bytes, known: WordHashes) -> tuple[np.ndarray, np.ndarray]:
    """Weight numbers of a text's words and word pairs, and their values: root
    counts, scaled so that the length of a text does not matter. The first
    weight is the bias."""
    words = known.of(text.lower().split())
    pairs = np.where(words[1:] == words[:-1], REPEATED, ngram_hashes(words, 2))
    hashes = np.concatenate([mixed(words), pairs]) >> np.uint64(64 - BITS)
    rows, counts = np.unique(hashes.astype(np.int64), return_counts=True)
    values = np.sqrt(counts)
    return np.r_[0, rows + 1], np.r_[BIAS, values / max(np.linalg.norm(values), 1)]


def chance(weights: np.ndarray, rows: np.ndarray, values: np.ndarray) -> float:
    return float(1 / (1 + np.exp(-np.clip(weights[rows] @ values, -35, 35))))


class Leader:
    """Follow-the-regularised-leader: weights come from summed gradients ``z``
    and summed squares ``n``."""

    def __init__(self, z: np.ndarray, n: np.ndarray, rate: float = 2.0, sparse: float = 1e-3, ridge: float = 1e-3):
        self.z, self.n = z, n
        self.rate, self.sparse, self.ridge = rate, sparse, ridge

    def weights(self, rows: np.ndarray | slice) -> np.ndarray:
        z = self.z[rows]
        size = np.maximum(np.abs(z) - self.sparse, 0)
        return -np.sign(z) * size / ((1 + np.sqrt(self.n[rows])) / self.rate + self.ridge)

    def learn(self, rows: np.ndarray, values: np.ndarray, label: int) -> None:
        weights = self.weights(rows)
        gradient = (1 / (1 + np.exp(-np.clip(weights @ values, -35, 35))) - label) * values
        squares = self.n[rows]
        self.z[rows] += gradient - (np.sqrt(squares + gradient**2) - np.sqrt(squares)) / self.rate * weights
        self.n[rows] = squares + gradient**2


def fitted(labelled: DataFrame, shards: int, rounds: int) -> np.ndarray:
    """Weights learned from ``(text, label, order)``, a sample of bounded size."""
    spark = labelled.sparkSession

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            rows, values = zip(*(features(text, known) for text in batch.column("text").to_pylist()), strict=True) if batch.num_rows else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("label"), batch.column("order"), binaries(r.astype(np.int32).tobytes() for r in rows),
                 binaries(v.astype(np.float32).tobytes() for v in values)],
                names=["label", "order", "rows", "values"],
            )

    encoded = labelled.select("text", "label", "order").mapInArrow(
        encode, "label int, order long, rows binary, values binary"
    )
    shard = F.pmod("order", F.lit(shards)).cast("int")
    encoded = stored(encoded.withColumn("shard", shard), "quality-sample")
    size = (1 << BITS) + 1
    z, n = np.zeros(size), np.zeros(size)
    for _ in range(rounds):
        sent = spark.sparkContext.broadcast((z, n))

        def learn(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            leader, learned = None, 0
            for batch in batches:
                leader = leader or Leader(*(part.copy() for part in sent.value))
                for label, rows, values in zip(*(batch.column(c).to_pylist() for c in ("label", "rows", "values")), strict=True):
                    leader.learn(np.frombuffer(rows, np.int32), np.frombuffer(values, np.float32), label)
                learned += batch.num_rows
            if learned:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([learned]), binaries([leader.z.tobytes()]), binaries([leader.n.tobytes()])],
                    names=["learned", "z", "n"],
                )

        states = (
            encoded.repartitionById(shards, "shard").sortWithinPartitions("order")
            .mapInArrow(learn, "learned long, z binary, n binary").collect()
        )  # one state for each shard, of a size set by BITS
        sent.destroy()
        if not states:
            break
        share = np.array([state.learned for state in states]) / sum(state.learned for state in states)
        z = sum(part * np.frombuffer(state.z) for part, state in zip(share, states, strict=True))
        n = sum(part * np.frombuffer(state.n) for part, state in zip(share, states, strict=True))
    return Leader(z, n).weights(slice(None)).astype(np.float32)


def quality_scores(
    docs: DataFrame,
    labels: DataFrame,
    held_out: Column,
    sample: int = 24_000,
    shards: int = 6,
    rounds: int = 3,
) -> DataFrame:
    """``(doc_id, held_out, score)`` for each row of ``docs``: the chance that
    its text is of good quality.

    Learns from at most ``sample`` rows of ``labels`` ``(doc_id, quality)``,
    drawn evenly by a hash of the doc_id, for which ``held_out``, a condition
    on the doc_id, is false. Only the text is used. Every row has a result,
    null texts and repeated or null doc_ids included; without labels all score 0.5.
    """
    ship_code()
    order = F.xxhash64("doc_id")
    usable = labels.where(~held_out & F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.min("quality").alias("label"))
    drawn = usable.withColumn("order", order).orderBy("order").limit(sample)
    drawn = stored(drawn.select("doc_id", F.col("label").cast("int").alias("label"), "order"), "quality-drawn")
    weights = fitted(with_text(docs, "doc_id").join(F.broadcast(drawn), "doc_id"), shards, rounds)
    sent = docs.sparkSession.sparkContext.broadcast(weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            scores = [chance(sent.value, *features(text, known)) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(scores, pa.float64())], names=["doc_id", "held_out", "score"]
            )

    rows = with_text(docs, F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    return rows.mapInArrow(score, "doc_id long, held_out boolean, score double")

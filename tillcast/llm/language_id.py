"""Language of texts by cross-parsing: how few phrases of a language's known
text does it take to spell this one?

Each language keeps a suffix automaton of a sample of its labelled texts, which
accepts exactly the sample's substrings. A text is read from left to right in
longest matches: where no sample text goes on like the match so far, a phrase
ends and the next begins. A phrase costs the bits that name a place in the
sample, so languages with smaller samples compare fairly, and the language with
the lowest cost wins.

Texts count as lower-case letters with a space for any run of other characters.
All texts of a batch are read side by side, in blocks of bounded length, one
step of every automaton at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.llm.tables import stored
from tillcast.session import ship_code

#: Of a text without letters, or when no language has been learned.
UNKNOWN = "und"
#: Ends each passage of a sample; no text holds it.
END = 0
#: Bytes of a text read from one starting point.
BLOCK = 1024


def letters(text: Column) -> Column:
    """Lower-case letters and marks of ``text``, one space between words."""
    return F.lower(F.regexp_replace(F.coalesce(text, F.lit("")), r"[^\p{L}\p{M}]+", " "))


def automaton(sample: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Edges ``(state, byte, next state)`` of the smallest automaton that
    accepts every substring of ``sample``. It starts in state 0."""
    following: list[dict[int, int]] = [{}]
    longest, link = [0], [-1]
    last = 0
    for byte in sample:
        new = len(following)
        following.append({})
        longest.append(longest[last] + 1)
        link.append(0)
        at, last = last, new
        while at >= 0 and byte not in following[at]:
            following[at][byte] = new
            at = link[at]
        if at < 0:
            continue
        target = following[at][byte]
        if longest[target] > longest[at] + 1:  # some ways into the target don't end like the new state
            copy = len(following)
            following.append(following[target].copy())
            longest.append(longest[at] + 1)
            link.append(link[target])
            link[target] = copy
            while at >= 0 and following[at].get(byte) == target:
                following[at][byte] = copy
                at = link[at]
            target = copy
        link[new] = target
    sizes = [len(edges) for edges in following]
    states = np.repeat(np.arange(len(following), dtype=np.int32), sizes)
    symbols = np.fromiter((byte for edges in following for byte in edges), np.uint8, len(states))
    targets = np.fromiter((state for edges in following for state in edges.values()), np.int32, len(states))
    return states, symbols, targets


class Parser:
    """The automata of all languages as one table of steps.

    ``steps[state + symbol]`` is twice the next state, plus one if a phrase
    begins with the symbol. Each language has one state more, before any text
    and after symbols that its sample lacks, from which every step begins one.
    """

    def __init__(self, automata: list[tuple[np.ndarray, np.ndarray, np.ndarray]]):
        used = np.unique(np.concatenate([symbols for _, symbols, _ in automata]))
        self.symbol = np.zeros(256, np.int64)  # 0: in no sample
        self.symbol[used] = np.arange(1, len(used) + 1)
        width = len(used) + 1
        outside = [int(targets.max(initial=0)) + 1 for _, _, targets in automata]
        first = np.cumsum([0, *outside]) + np.arange(len(automata) + 1)
        self.starts = (first[:-1] + outside) * width
        self.steps = np.empty(first[-1] * width, np.int32 if first[-1] * width < 1 << 30 else np.int64)
        for low, high, start, (states, symbols, targets) in zip(first[:-1], first[1:], self.starts, automata, strict=True):
            own = self.steps[low * width : high * width].reshape(-1, width)
            following = (low + targets.astype(np.int64)) * width * 2
            begun = np.full(width, start * 2 + 1)
            begun[self.symbol[symbols[states == 0]]] = following[states == 0] + 1
            own[:] = begun
            own[states, self.symbol[symbols]] = following

    def phrases(self, texts: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Phrases of each text in each language: one row a language. Text
        ``i`` is ``texts[offsets[i]:offsets[i + 1]]``."""
        sizes = np.diff(offsets)
        blocks = -(-sizes // BLOCK)
        text = np.repeat(np.arange(len(sizes)), blocks)
        begin = offsets[text] + (np.arange(len(text)) - np.repeat(np.cumsum(blocks) - blocks, blocks)) * BLOCK
        length = np.minimum(offsets[text + 1] - begin, BLOCK)
        order = np.argsort(-length, kind="stable")
        begin, length, text = begin[order], length[order], text[order]
        running = len(length) - np.searchsorted(length[::-1], np.arange(BLOCK), "right")
        symbols = self.symbol[texts]
        state = np.repeat(self.starts[:, None], len(text), 1)
        begun = np.zeros(state.shape, np.int64)
        for step, count in enumerate(running[: length.max(initial=0)].tolist()):
            after = self.steps[state[:, :count] + symbols[begin[:count] + step]]
            begun[:, :count] += after & 1
            state[:, :count] = after >> 1
        return np.stack([np.bincount(text, row, len(sizes)) for row in begun])


def samples(labelled: DataFrame, documents: int, passages: int, length: int) -> DataFrame:
    """``(lang, sample)``: passages drawn evenly by hash from the texts of
    evenly drawn rows of ``labelled`` ``(doc_id, text, lang)``."""
    drawn = labelled.select("text", "lang", F.xxhash64("doc_id", "lang").alias("order"))
    by_order = Window.partitionBy("lang").orderBy("order", "text")
    drawn = drawn.withColumn("place", F.row_number().over(by_order)).where(F.col("place") <= documents)
    parts = F.sequence(F.lit(0), F.floor((F.length("text") - 1) / length))
    cut = (
        drawn.select("lang", "order", letters(F.col("text")).alias("text")).where("trim(text) != ''")
        .select("lang", "order", "text", F.explode(parts).alias("part"))
        .select("lang", F.xxhash64("order", "part").alias("order"), F.substring("text", (F.col("part") * length + 1).cast("int"), F.lit(length)).alias("text"))
        .groupBy("lang", "text").agg(F.min("order").alias("order"))
    )
    place = F.row_number().over(Window.partitionBy("lang").orderBy("order", "text"))
    kept = cut.withColumn("place", place).where(F.col("place") <= passages)
    texts = F.transform(F.array_sort(F.collect_list(F.struct("place", "text"))), lambda p: p["text"])
    return kept.groupBy("lang").agg(F.array_join(texts, chr(END)).alias("sample"))


def learned(labelled: DataFrame, documents: int, passages: int, length: int) -> list:
    """``(lang, size, states, symbols, targets)`` of each language, by name."""

    def build(groups: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in groups:
            for lang, sample in zip(group["lang"], group["sample"], strict=True):
                text = sample.encode()
                edges = [part.tobytes() for part in automaton(text)]
                yield pd.DataFrame([(lang, len(text), *edges)], columns=["lang", "size", "states", "symbols", "targets"])

    texts = samples(labelled, documents, passages, length).repartition("lang")
    built = texts.mapInPandas(build, "lang string, size long, states binary, symbols binary, targets binary")
    return stored(built, "languages").orderBy("lang").collect()  # a row of bounded size for each language


def languages(
    docs: DataFrame, held_out: Column, documents: int = 400, passages: int = 400, length: int = 160
) -> DataFrame:
    """``(doc_id, held_out, lang_pred, score)`` for each row of ``docs``: the
    language that its text is most likely in, and how likely it is among those
    learned, if all are equally common.

    Learns from the texts with a ``lang`` for which ``held_out``, a condition
    on the doc_id, is false: up to ``passages`` passages of ``length``
    characters for each language, from up to ``documents`` of its rows. Every
    row has a result, repeated and null doc_ids included. Null texts, texts
    without a letter, and all texts if nothing could be learned, are ``und``
    with score 0. Of languages that tie, the first by name wins.
    """
    ship_code()
    held_out = F.coalesce(held_out, F.lit(False))
    rows = learned(docs.where(~held_out & F.col("lang").isNotNull()), documents, passages, length)
    sent = docs.sparkSession.sparkContext.broadcast([tuple(row) for row in rows])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = (np.int32, np.uint8, np.int32)
        automata = [tuple(map(np.frombuffer, row[2:], kinds)) for row in sent.value]
        parser = Parser(automata) if automata else None
        names = np.array([row[0] for row in sent.value] + [UNKNOWN], object)
        bits = np.log2([max(row[1], 2) for row in sent.value])
        for batch in batches:
            texts = batch.column("letters").cast(pa.large_binary())
            offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
            best, score = np.full(len(texts), -1), np.zeros(len(texts))
            if parser and len(texts):
                data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[: offsets[-1]]
                cost = parser.phrases(data, offsets) * bits[:, None]
                known = batch.column("known").to_numpy(zero_copy_only=False)
                best = np.where(known, cost.argmin(0), -1)
                score = np.where(known, 1 / np.exp2(np.maximum(cost.min(0) - cost, -1000)).sum(0), 0)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(names[best], pa.string()), pa.array(score)],
                names=["doc_id", "held_out", "lang_pred", "score"],
            )

    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        held_out.alias("held_out"),
        F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("known"),
        letters(F.col("text")).alias("letters"),
    )
    return texts.mapInArrow(predict, "doc_id long, held_out boolean, lang_pred string, score double")

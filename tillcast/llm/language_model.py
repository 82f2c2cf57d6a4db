"""Scores texts with a hashed maximum-entropy language model.

Frequent words are symbols of their own; each other word shares a symbol with
words of like beginnings and ends, and has a part of that symbol's
probability by its count. Symbols form classes. The probability of a symbol is
that of its class times that of the symbol within the class, two softmaxes
over hashed features: the word before, the word before that, and both. All
words are counted; weights are trained by gradient updates that run in every
task and are averaged between rounds.

A text is its words in lower case (A to Z only) and one end mark.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.llm.tables import stored
from tillcast.llm.words import binaries, mixed, with_text
from tillcast.session import ship_code

#: No word holds a line break, so this stands for the end of a text.
END = b"\n"
CLASSES, MEMBERS = 32, 64
SYMBOLS = CLASSES * MEMBERS
FREQUENT = SYMBOLS // 2
PAIRS = 1 << 13
#: Rows of the two tables of weights; both fit 16 bits, which sort fast.
CLASS_ROWS, MEMBER_ROWS = 2 * (SYMBOLS + 1) + PAIRS, 1 << 14
#: Words in one dictionary, which bounds what a task holds.
BLOCK_WORDS = 500_000
#: Pieces in which weights are averaged.
PIECES = 32


@dataclass
class Weights:
    """Softmax weights by feature row, and fixed biases from symbol counts."""

    of_class: np.ndarray
    of_member: np.ndarray
    class_bias: np.ndarray
    member_bias: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> Weights:
        members = counts.reshape(CLASSES, MEMBERS) + 0.5
        total = members.sum(axis=1)
        return cls(
            np.zeros((CLASS_ROWS, CLASSES), np.float32),
            np.zeros((MEMBER_ROWS, MEMBERS), np.float32),
            np.log(total / total.sum()).astype(np.float32),
            np.log(members / total[:, None]).astype(np.float32),
        )

    def arrays(self) -> tuple[np.ndarray, ...]:
        """What to broadcast: workers may not have this class to unpickle."""
        return self.of_class, self.of_member, self.class_bias, self.member_bias

    def flat(self) -> np.ndarray:
        return np.concatenate([self.of_class.ravel(), self.of_member.ravel()])

    def moved(self, change: np.ndarray) -> Weights:
        cut = self.of_class.size
        return Weights(
            self.of_class + change[:cut].reshape(self.of_class.shape),
            self.of_member + change[cut:].reshape(self.of_member.shape),
            self.class_bias,
            self.member_bias,
        )


def features(symbols: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of the class weights and of the member weights for each symbol.
    ``starts`` are the positions where texts begin."""
    before = np.r_[SYMBOLS, symbols[:-1]].astype(np.int64)
    before[starts] = SYMBOLS
    skipped = np.r_[SYMBOLS, before[:-1]]
    skipped[starts] = SYMBOLS
    pair = before * (SYMBOLS + 1) + skipped
    classes = np.stack([before, SYMBOLS + 1 + skipped, 2 * (SYMBOLS + 1) + pair * 40503 % 65521 % PAIRS])
    own = symbols.astype(np.int64) // MEMBERS
    members = np.stack([(before * CLASSES + own) * 40503 % 65521, (skipped * CLASSES + own) * 30011 % 65519])
    return classes, members % MEMBER_ROWS


def softmax(bias: np.ndarray, weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
    logits = bias + weights[rows[0]]
    for row in rows[1:]:
        logits += weights[row]
    logits -= logits.max(axis=1, keepdims=True)
    np.exp(logits, out=logits)
    logits /= logits.sum(axis=1, keepdims=True)
    return logits


def symbol_chances(model: Weights, symbols: np.ndarray, starts: np.ndarray, step: int = 1 << 14) -> np.ndarray:
    """Natural logarithm of each symbol's probability after those before it."""
    classes, members = features(symbols, starts)
    own, member = np.divmod(symbols.astype(np.int64), MEMBERS)
    out = np.empty(len(symbols))
    for low in range(0, len(symbols), step):
        at = slice(low, low + step)
        n = np.arange(len(own[at]))
        by_class = softmax(model.class_bias, model.of_class, classes[:, at])[n, own[at]]
        by_member = softmax(model.member_bias[own[at]], model.of_member, members[:, at])[n, member[at]]
        out[at] = np.log(by_class.astype(np.float64)) + np.log(by_member.astype(np.float64))
    return out


def train(model: Weights, symbols: np.ndarray, starts: np.ndarray, sums: list[np.ndarray], rate: float) -> None:
    """Gradient updates of ``model`` in small batches, each step scaled by the
    squares of a row's earlier gradients, held in ``sums``."""
    classes, members = features(symbols, starts)
    own, member = np.divmod(symbols.astype(np.int64), MEMBERS)
    step = 1 << 12
    for low in range(0, len(symbols), step):
        at = slice(low, low + step)
        n = np.arange(len(own[at]))
        for bias, weights, rows, target, squares in (
            (model.class_bias, model.of_class, classes[:, at], own[at], sums[0]),
            (model.member_bias[own[at]], model.of_member, members[:, at], member[at], sums[1]),
        ):
            gradient = softmax(bias, weights, rows)
            gradient[n, target] -= 1
            order = np.argsort(rows.astype(np.uint16), axis=None, kind="stable")
            sorted_rows = rows.ravel()[order]
            first = np.flatnonzero(np.r_[True, sorted_rows[1:] != sorted_rows[:-1]])
            total = np.add.reduceat(gradient[order % len(n)], first, axis=0)
            touched = sorted_rows[first]
            squares[touched] += total**2
            weights[touched] -= rate * total / np.sqrt(squares[touched] + 1)


def encoded_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Texts as numbers of words in their block's dictionary, and the rows of
    those dictionaries with each word's count in training texts."""
    schema = "block long, number int, word binary, seen long, doc_id long, held_out boolean, numbers binary"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        known = numbered()
        seen = np.zeros(0, np.int64)

        def dictionary() -> pa.RecordBatch:
            n = len(known)
            counts = np.r_[seen, np.zeros(n - len(seen), np.int64)]
            return _rows(schema, n, block=np.full(n, block), number=np.arange(n, dtype=np.int32),
                         word=binaries(known), seen=counts)

        for batch in batches:
            held = batch.column("held_out").to_pylist()
            texts = []
            for text, out in zip(batch.column("text").to_pylist(), held, strict=True):
                words = text.lower().split()
                words.append(END)
                numbers = np.fromiter(map(known.__getitem__, words), np.int32, len(words))
                if not out:
                    if len(seen) < len(known):
                        seen = np.r_[seen, np.zeros(2 * len(known) - len(seen), np.int64)]
                    np.add.at(seen, numbers, 1)
                texts.append(numbers.tobytes())
            yield _rows(schema, len(texts), block=np.full(len(texts), block), doc_id=batch.column("doc_id"),
                        held_out=batch.column("held_out"), numbers=binaries(texts))
            if len(known) > BLOCK_WORDS:
                seen = seen[: len(known)]
                yield dictionary()
                known, seen, block = numbered(), np.zeros(0, np.int64), block + 1
        if known:
            seen = seen[: len(known)]
            yield dictionary()

    rows = with_text(docs, F.col("doc_id").cast("long").alias("doc_id"), held_out.alias("held_out"))
    return rows.mapInArrow(encode, schema)


def numbered() -> defaultdict[bytes, int]:
    """Gives each new key the next number."""
    numbers: defaultdict[bytes, int] = defaultdict()
    numbers.default_factory = numbers.__len__
    return numbers


def _rows(schema: str, n: int, **columns) -> pa.RecordBatch:
    """A batch of ``n`` rows with ``columns``, the others of ``schema`` null."""
    kinds = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary(), "boolean": pa.bool_()}
    names = [part.split() for part in schema.split(", ")]
    values = [
        pa.nulls(n, kinds[kind])
        if name not in columns
        else columns[name].cast(kinds[kind])
        if isinstance(columns[name], pa.Array)
        else pa.array(columns[name], kinds[kind])
        for name, kind in names
    ]
    return pa.RecordBatch.from_arrays(values, names=[name for name, _ in names])


def counted_words(encoded: DataFrame) -> DataFrame:
    """Every dictionary row with its word's count in all training texts, and
    ``first`` true on one row of each word."""
    of_word = Window.partitionBy("word")
    return encoded.where("word is not null").select(
        "block",
        "number",
        "word",
        F.sum("seen").over(of_word).alias("count"),
        (F.row_number().over(of_word.orderBy("block")) == 1).alias("first"),
    )


def symbols_of(words: DataFrame) -> DataFrame:
    """Adds ``symbol``: its own for a frequent word, shared for the others."""
    frequent = (
        words.where("first and count > 0").orderBy(F.desc("count"), "word").limit(FREQUENT)
        .select("word").collect()
    )  # at most FREQUENT words
    own = words.sparkSession.createDataFrame(
        [(bytes(row.word), i) for i, row in enumerate(frequent)], "word binary, own int"
    )
    ends = F.concat(F.substring("word", 1, 2), F.substring("word", -1, 1))
    shared = FREQUENT + F.pmod(F.xxhash64(ends), F.lit(SYMBOLS - FREQUENT)).cast("int")
    return words.join(F.broadcast(own), "word", "left").withColumn("symbol", F.coalesce("own", shared)).drop("own")


@dataclass
class Shares:
    """What turns a word's count into its part of its symbol's probability."""

    tokens: np.ndarray
    words: np.ndarray
    discount: float

    def log10(self, symbols: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Each count is lowered by the discount; what that frees in a symbol
        goes to words never counted. A frequent word has its symbol to itself."""
        tokens, words = self.tokens[symbols], self.words[symbols]
        new = np.where(tokens > 0, self.discount * words / np.maximum(tokens, 1), 1)
        known = (counts - self.discount) / np.maximum(tokens, 1)
        return np.where(symbols < FREQUENT, 0, np.log10(np.where(counts > 0, known, new)))


def coded_texts(encoded: DataFrame, words: DataFrame, tokens: int, distinct: int, shares: Shares) -> DataFrame:
    """Per text its symbols, the base score, and the score of its words within symbols."""
    schema = (
        "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, within double, symbols binary"
    )
    base = np.log10(tokens + 0.5 * (distinct + 1))

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, parts, table = None, [], None
        for batch in batches:
            blocks = batch.column("block").to_numpy()
            cuts = np.flatnonzero(np.r_[True, blocks[1:] != blocks[:-1]]) if len(blocks) else []
            for start, end in zip(cuts, [*cuts[1:], len(blocks)], strict=True):
                rows = batch.slice(start, end - start)
                if blocks[start] != current:
                    current, parts, table = blocks[start], [], None
                is_word = rows.column("doc_row").to_numpy(zero_copy_only=False) == 0
                n = int(is_word.sum())  # words of a block come before its texts
                if n:
                    parts.append([rows.column(c).slice(0, n).to_numpy() for c in ("number", "count", "symbol")])
                if n == len(rows):
                    continue
                if table is None:
                    number, count, symbol = map(np.concatenate, zip(*parts, strict=True))
                    table = np.empty((3, len(number)))
                    table[:, number] = [count > 0, np.log10(count + 0.5) - base, shares.log10(symbol, count)]
                    of_word = np.empty(len(number), np.uint16)
                    of_word[number] = symbol
                texts = rows.slice(n)
                out = []
                for numbers in texts.column("numbers").to_pylist():
                    numbers = np.frombuffer(numbers, np.int32)
                    sums = table[:, numbers].sum(axis=1)
                    out.append((len(numbers), int(sums[0]), sums[1], sums[2], of_word[numbers].tobytes()))
                columns = [pa.array(column) for column in zip(*out, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [texts.column("doc_id"), texts.column("held_out"), *columns[:4], columns[4].cast(pa.binary())],
                    names=[part.split()[0] for part in schema.split(", ")],
                )

    nothing = {"number": "int", "count": "long", "symbol": "int"}
    texts = encoded.where("word is null").select(
        "block", *[F.lit(None).cast(t).alias(c) for c, t in nothing.items()], "doc_id", "held_out", "numbers",
        F.lit(1).alias("doc_row"),
    )
    rows = words.select(
        "block", *nothing, F.lit(None).cast("long").alias("doc_id"), F.lit(None).cast("boolean").alias("held_out"),
        F.lit(None).cast("binary").alias("numbers"), F.lit(0).alias("doc_row"),
    )
    return (
        texts.unionByName(rows).repartition("block").sortWithinPartitions("block", "doc_row").mapInArrow(code, schema)
    )


def text_batches(batches: Iterator[pa.RecordBatch], most: int = 1 << 20) -> Iterator[tuple]:
    """Rows of a batch with their symbols in one array, and where each text starts."""
    for whole in batches:
        sizes = np.cumsum([len(v) // 2 for v in whole.column("symbols").to_pylist()]) if whole.num_rows else []
        start = 0
        while start < whole.num_rows:
            before = sizes[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(sizes, before + most, "right")))
            rows = whole.slice(start, end - start)
            symbols = np.frombuffer(b"".join(rows.column("symbols").to_pylist()), np.uint16)
            yield rows, symbols, np.r_[0, sizes[start : end - 1] - before].astype(np.int64)
            start = end


def averaged(changes: DataFrame) -> np.ndarray:
    """Mean change of every weight over the tasks that changed its row, summed
    piece by piece in two stages, so that no task reads what all others made."""

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, list[np.ndarray]] = {}
        for batch in batches:
            for piece, change, tasks in zip(*(c.to_pylist() for c in batch.columns[:3]), strict=True):
                pair = np.frombuffer(change, np.float32), np.frombuffer(tasks, np.int32)
                sums[piece] = [a + b for a, b in zip(sums[piece], pair, strict=True)] if piece in sums else [*pair]
        for piece, (change, tasks) in sums.items():
            yield pa.RecordBatch.from_pydict(
                {"piece": [piece], "change": [change.tobytes()], "tasks": [tasks.tobytes()], "lane": [0]},
                pa.schema([("piece", pa.int32()), ("change", pa.binary()), ("tasks", pa.binary()), ("lane", pa.int32())]),
            )

    schema = "piece int, change binary, tasks binary, lane int"
    summed = changes.repartition("piece", "lane").mapInArrow(total, schema).repartition("piece").mapInArrow(total, schema)
    pieces = sorted(summed.select("piece", "change", "tasks").collect())  # PIECES rows, the size of the model
    changes_, tasks = (np.concatenate([np.frombuffer(p[i], kind) for p in pieces]) for i, kind in ((1, np.float32), (2, np.int32)))
    return (changes_ / np.maximum(tasks, 1)).astype(np.float32)


def fitted(coded: DataFrame, counts: np.ndarray, rounds: int, rate: float) -> Weights:
    """Trains on every training text once. Round by round, each task starts
    from the common weights and updates them on its own texts."""
    spark = coded.sparkSession
    model = Weights.from_counts(counts)
    for turn in range(rounds):
        sent = spark.sparkContext.broadcast(model.arrays())

        def changes(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            start = Weights(*sent.value)
            own = start.moved(np.float32(0) * start.flat())
            sums = [np.zeros_like(own.of_class), np.zeros_like(own.of_member)]
            for _, symbols, starts in text_batches(batches):
                train(own, symbols, starts, sums, rate)
            change = own.flat() - start.flat()
            if not change.any():
                return
            lane = TaskContext.get().partitionId() % 64
            for piece, part in enumerate(np.array_split(change, PIECES)):
                yield pa.RecordBatch.from_pydict(
                    {"piece": [piece], "change": [part.tobytes()], "tasks": [(part != 0).astype(np.int32).tobytes()],
                     "lane": [lane]},
                    pa.schema([("piece", pa.int32()), ("change", pa.binary()), ("tasks", pa.binary()), ("lane", pa.int32())]),
                )

        mine = coded.where(~F.col("held_out") & (F.pmod(F.xxhash64("doc_id"), F.lit(rounds)) == turn))
        made = mine.select("symbols").mapInArrow(changes, "piece int, change binary, tasks binary, lane int")
        change = averaged(made) if not mine.isEmpty() else np.float32(0)
        model = model.moved(change + np.zeros_like(model.flat()))
    return model


def score_texts(docs: DataFrame, held_out: Column, rounds: int = 2, rate: float = 0.3) -> DataFrame:
    """``(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score)``
    for each row of ``docs``, learning from the rows where ``held_out`` is false.

    ``score`` is the model's log10 probability of the text. ``base_score`` is
    that of independent words with half a count added to each; ``n_known``
    counts tokens that occur in training texts, ``train_tokens`` all tokens
    there. Every row has a result, repeated and null doc_ids included; where
    ``held_out`` is null the row is one to learn from.
    """
    ship_code()
    spark = docs.sparkSession
    encoded = stored(encoded_texts(docs, F.coalesce(held_out, F.lit(False))), "texts-encoded")
    words = symbols_of(stored(counted_words(encoded), "words-counted"))
    known = words.where("first and count > 0").groupBy("symbol").agg(
        F.sum("count").alias("tokens"), F.count("*").alias("words"),
        F.count_if(F.col("count") == 1).alias("once"), F.count_if(F.col("count") == 2).alias("twice"),
    )
    tokens, distinct = np.zeros(SYMBOLS, np.int64), np.zeros(SYMBOLS, np.int64)
    once = twice = 0
    for row in known.collect():  # one row for each symbol
        tokens[row.symbol], distinct[row.symbol] = row.tokens, row.words
        once, twice = once + row.once, twice + row.twice
    shares = Shares(tokens, distinct, (once + 0.5) / (once + 2 * twice + 1))
    coded = stored(coded_texts(encoded, words, int(tokens.sum()), int(distinct.sum()), shares), "texts-coded")
    sent = spark.sparkContext.broadcast(fitted(coded, tokens, rounds, rate).arrays())

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Weights(*sent.value)
        for rows, symbols, starts in text_batches(batches):
            chances = np.add.reduceat(symbol_chances(model, symbols, starts), starts) / np.log(10)
            yield pa.RecordBatch.from_arrays(
                [*rows.columns[:5], pa.array(chances + rows.column("within").to_numpy())],
                names=[*rows.schema.names[:5], "score"],
            )

    scored = coded.mapInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"
    )
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(int(tokens.sum())).cast("long").alias("train_tokens"),
        "base_score", "score",
    )

"""Byte-level BPE of whole texts, long ones in overlapping chunks.

A text is split by a pattern into pre-tokens, each of which is encoded by
itself. Texts over a chunk's length are cut into chunks that overlap. All
chunks find their pre-token boundaries in parallel; where two neighbours agree
on one in their overlap, the text can be cut without changing any token. The
pieces between such cuts are encoded in parallel and their ids put together.
Neighbours that agree on no boundary stay one piece. Decoding joins the bytes
that the ids stand for.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcast.llm.tables import stored
from tillcast.llm.words import binaries
from tillcast.session import ship_code

#: Pre-tokens: English endings, words, numbers, other characters, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Runs of at least this many blanks are encoded apart.
LONG_RUN = 10_000


class Codec:
    """Encodes and decodes by a rank file, read once and sent to all tasks."""

    def __init__(self, spark: SparkSession, ranks_file: str, pattern: str = PATTERN):
        with open(ranks_file, "rb") as file:
            self.ranks = spark.sparkContext.broadcast(file.read())
        self.pattern = pattern

    def token_ids(self) -> dict[bytes, int]:
        pairs = (line.split() for line in self.ranks.value.splitlines() if line.strip())
        return {base64.b64decode(token): int(rank) for token, rank in pairs}

    def encoding(self, pattern: str | None = None):
        import tiktoken

        return tiktoken.Encoding(
            "ranks", pat_str=pattern or self.pattern, mergeable_ranks=self.token_ids(), special_tokens={}
        )

    def ids(self) -> Callable[[str], np.ndarray]:
        """A function from a text to its ids, special tokens read as plain text.

        The pattern's search for the last of many blanks needs memory for each.
        All but the last blank of a long run, or the whole run at the end of a
        text, are one pre-token, so they are encoded apart.
        """
        import regex

        encoding, blanks = self.encoding(), None
        long_run = regex.compile(r"\s{%d,}" % LONG_RUN)

        def encode(text: str) -> np.ndarray:
            nonlocal blanks
            parts, done = [], 0
            for run in long_run.finditer(text) if len(text) >= LONG_RUN else ():
                blanks = blanks or self.encoding(r"\s+")
                end = run.end() - (run.end() < len(text))
                parts.append(encoding.encode_to_numpy(text[done : run.start()], disallowed_special=()))
                parts.append(blanks.encode_to_numpy(text[run.start() : end], disallowed_special=()))
                done = end
            last = encoding.encode_to_numpy(text[done:], disallowed_special=())
            return np.concatenate([*parts, last]) if parts else last

        return encode

    def encoder(self, keys: int):
        """Takes the last column of each batch, a text, to ids as unsigned 32-bit integers."""

        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            ids_of = self.ids()
            for batch in batches:
                ids = binaries(ids_of(text).astype("<u4").tobytes() for text in batch.column(keys).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:keys], ids], names=[*batch.schema.names[:keys], "ids"]
                )

        return encode


def boundaries(text: str, pattern) -> np.ndarray:
    """Where pre-tokens of ``text`` begin after a character that is not white
    space, as one after white space may depend on what was cut off."""
    starts = [match.start() for match in pattern.finditer(text)]
    return np.array([at for at in starts[1:-1] if not text[at - 1].isspace()], np.int64)


def pieces(long_texts: DataFrame, pattern: str, chunk: int, overlap: int) -> DataFrame:
    """``(row, piece, text)``: texts ``(row, text)`` cut where overlapping
    chunks agree on a boundary."""
    spread = long_texts.withColumn("chunk", F.explode(F.sequence(F.lit(0), ((F.length("text") - 1) / chunk).cast("int"))))
    chunks = spread.select(
        "row", "chunk", F.substring("text", F.col("chunk") * chunk + 1, F.lit(chunk + overlap)).alias("text")
    )
    chunks = chunks.repartition("row", "chunk")

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import regex

        compiled = regex.compile(pattern)
        for batch in batches:
            heads, tails = [], []
            for text in batch.column("text").to_pylist():
                found = boundaries(text, compiled)
                heads.append(found[found < overlap])
                tails.append(found[found >= chunk] - chunk)
            arrays = [pa.array(column, pa.list_(pa.int64())) for column in (heads, tails)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *arrays], names=[*batch.schema.names, "head", "tail"])

    in_text = Window.partitionBy("row").orderBy("chunk")
    agreed = F.array_min(F.array_intersect("head", F.lag("tail").over(in_text)))
    cut = chunks.mapInArrow(split, "row long, chunk int, text string, head array<long>, tail array<long>")
    cut = cut.withColumn("cut", F.when(F.col("chunk") == 0, 0).otherwise(agreed))
    following = F.coalesce(F.lead("cut").over(in_text), F.lit(0))
    begin = F.coalesce("cut", F.lit(0))
    part = F.substring("text", (begin + 1).cast("int"), (F.lit(chunk) + following - begin).cast("int"))
    parts = cut.select("row", "chunk", part.alias("part"), F.count("cut").over(in_text).alias("piece"))
    texts = F.transform(F.array_sort(F.collect_list(F.struct("chunk", "part"))), lambda p: p["part"])
    return parts.groupBy("row", "piece").agg(F.array_join(texts, "").alias("text"))


def encoded(docs: DataFrame, codec: Codec, chunk: int = 1 << 15, overlap: int = 1 << 10) -> DataFrame:
    """``(doc_id, ids)`` for each row of ``docs``: the ids of its text as
    little-endian unsigned 32-bit integers, special tokens read as plain text.

    Every row has a result, repeated and null doc_ids included; null and empty
    texts have no ids.
    """
    ship_code()
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    short = texts.where(F.length("text") <= chunk).mapInArrow(codec.encoder(1), "doc_id long, ids binary")

    long_texts = stored(
        texts.where(F.length("text") > chunk).withColumn("row", F.monotonically_increasing_id()), "texts-long"
    )
    cut = pieces(long_texts.select("row", "text"), codec.pattern, chunk, overlap)
    by_piece = cut.repartition("row", "piece").mapInArrow(codec.encoder(2), "row long, piece long, ids binary")
    in_order = F.array_sort(F.collect_list(F.struct("piece", "ids")))
    joined = F.reduce(in_order, F.lit(b""), lambda done, piece: F.concat(done, piece["ids"]))
    whole = by_piece.groupBy("row").agg(joined.alias("ids"))
    return short.unionByName(long_texts.select("row", "doc_id").join(whole, "row").select("doc_id", "ids"))


def decoded(ids: DataFrame, codec: Codec) -> DataFrame:
    """``(doc_id, ids, bytes)``: the bytes that each row's ids stand for."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = codec.encoding()
        for batch in batches:
            texts = binaries(
                encoding.decode_bytes(np.frombuffer(row, "<u4").tolist()) for row in batch.column("ids").to_pylist()
            )
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], names=["doc_id", "ids", "bytes"])

    return ids.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids binary, bytes binary")

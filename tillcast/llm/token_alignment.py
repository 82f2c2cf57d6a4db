"""How the tokens of two tokenizers correspond over a corpus.

Both tokenizers encode the same bytes. Where a token of each ends at the same
byte, the two are linked and a group of tokens that cover the same bytes ends.
How often a pair is linked in the whole corpus is kept in an inverted index:
each pair has bitmaps over the documents of a block, one for the documents that
link it and further ones for the binary digits of how many more links each of
them holds. Counting their bits gives a pair's documents and links, and going
through them again carries the pair's scores back to its documents.

Bitmaps are lists of places where that is shorter. A block holds a bounded
number of links, so frequent pairs have many small bitmaps and no large one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcast.llm.byte_bpe import Codec
from tillcast.llm.tables import stored
from tillcast.llm.words import binaries
from tillcast.session import ship_code

#: Most documents in a block, as a place in it takes 16 bits.
PLACES = 1 << 16
DOCUMENT = {"place": pa.int32(), "doc_id": pa.int64(), "n_a": pa.int64(), "n_b": pa.int64(), "n_groups": pa.int64(), "groups": pa.string()}
PAIR = {"a": pa.int32(), "b": pa.int32(), "digit": pa.int32(), "bits": pa.int64(), "documents": pa.binary()}
ROW = pa.schema({"block": pa.int64(), **DOCUMENT, **PAIR})


class Pieces:
    """A tokenizer of word pieces, read once and sent to all tasks."""

    def __init__(self, spark: SparkSession, model_file: str):
        with open(model_file, "rb") as file:
            self.model = spark.sparkContext.broadcast(file.read())

    def encoder(self):
        """Encodes a text, before which it puts a space."""
        from sentencepiece import SentencePieceProcessor

        return SentencePieceProcessor(model_proto=self.model.value)

    @staticmethod
    def tokens(encoder) -> list[bytes]:
        """The bytes that each id stands for."""
        pieces = [encoder.id_to_piece(i) for i in range(encoder.get_piece_size())]
        return [
            bytes([int(piece[3:5], 16)]) if encoder.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(pieces)
        ]


class Written:
    """Ids in decimal, each followed by a sign: one within a group, one at its end."""

    def __init__(self, ids: int, last: str):
        self.within = np.array([f"{i}," for i in range(ids)], object)
        self.last = np.array([f"{i}{last}" for i in range(ids)], object)

    def of(self, ids: np.ndarray, ends: np.ndarray) -> np.ndarray:
        texts = self.within[ids]
        texts[ends] = self.last[ids[ends]]
        return texts


class Aligner:
    """Encodes texts with both tokenizers and links the tokens."""

    def __init__(self, codec: Codec, pieces: Pieces):
        self.a_ids, self.b = codec.ids(), pieces.encoder()
        a_tokens = sorted(ranks := codec.token_ids(), key=ranks.get)
        self.b_tokens = np.array(pieces.tokens(self.b), object)
        self.a_sizes = np.array([*map(len, a_tokens)])
        self.b_sizes = np.array([*map(len, self.b_tokens)])
        self.a_written, self.b_written = Written(len(a_tokens), "|"), Written(len(self.b_tokens), ";")

    def align(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray] | None:
        """Ids of both tokenizers and where in each the linked ones are; None
        if there are none or they stand for other bytes than the text."""
        if not text:
            return None
        b = np.array(self.b.encode(text), np.int64)
        whole = (" " + text).encode()
        if b"".join(self.b_tokens[b].tolist()) != whole:
            return None
        a = self.a_ids(" " + text).astype(np.int64)
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        if a_ends[-1] != len(whole):
            return None
        shared = np.intersect1d(a_ends, b_ends, assume_unique=True)
        return a, b, np.searchsorted(a_ends, shared), np.searchsorted(b_ends, shared)

    def groups(self, a: np.ndarray, b: np.ndarray, a_last: np.ndarray, b_last: np.ndarray) -> str:
        """``a1,a2|b1;a3|b2,b3``: the ids of each group."""
        texts = np.empty(len(a) + len(b), object)
        a_sizes, b_sizes = np.diff(a_last, prepend=-1), np.diff(b_last, prepend=-1)
        texts[np.arange(len(a)) + np.repeat(b_last + 1 - b_sizes, a_sizes)] = self.a_written.of(a, a_last)
        texts[np.arange(len(b)) + np.repeat(a_last + 1, b_sizes)] = self.b_written.of(b, b_last)
        return "".join(texts.tolist())[:-1]


def bitmaps(found: np.ndarray, documents: int, digit: int) -> Iterator[dict[str, pa.Array]]:
    """A bitmap for each pair in ``found``, sorted numbers made of two token
    ids of 24 bits and a document's place of 16 bits."""
    pairs, first, bits = np.unique(found >> np.uint64(16), return_index=True, return_counts=True)
    places = (found & np.uint64(PLACES - 1)).astype("<u2")
    listed = 2 * bits <= (documents + 7) // 8
    marked = []
    for low, size in zip(first[~listed].tolist(), bits[~listed].tolist(), strict=True):
        row = np.zeros(documents, bool)
        row[places[low : low + size]] = True
        marked.append(np.packbits(row).tobytes())
    offsets = np.r_[0, np.cumsum(2 * bits[listed])].astype(np.int32)
    data = places[np.repeat(listed, bits)]
    lists = pa.Array.from_buffers(pa.binary(), int(listed.sum()), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    for rows, values in ((listed, lists), (~listed, binaries(marked))):
        yield {
            "a": pa.array((pairs[rows] >> np.uint64(24)).astype(np.int32)),
            "b": pa.array((pairs[rows] & np.uint64((1 << 24) - 1)).astype(np.int32)),
            "digit": pa.array(np.full(len(values), digit, np.int32)),
            "bits": pa.array(bits[rows]),
            "documents": values,
        }


def inverted(links: np.ndarray, documents: int) -> Iterator[dict[str, pa.Array]]:
    """The bitmaps of all pairs in ``links``: ``digit`` 0 marks the documents
    that link a pair, ``digit`` 1 and up the binary digits, lowest first, of how
    many more times than once they do."""
    found, count = np.unique(links, return_counts=True)
    more = count - 1
    yield from bitmaps(found, documents, 0)
    for digit in range(int(more.max(initial=0)).bit_length()):
        yield from bitmaps(found[more >> digit & 1 == 1], documents, digit + 1)


def places_of(pairs: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Every marked place in the bitmaps of ``pairs`` and the number of its row."""
    bits = pairs["bits"].to_numpy()
    documents = pairs["documents"].combine_chunks()
    listed = np.diff(np.frombuffer(documents.buffers()[1], np.int32)[documents.offset :][: len(bits) + 1]) == 2 * bits
    places = [np.frombuffer(b"".join(documents.filter(pa.array(listed)).to_pylist()), "<u2")]
    for bitmap in documents.filter(pa.array(~listed)).to_pylist():
        places.append(np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, np.uint8))))
    rows = np.r_[np.flatnonzero(listed), np.flatnonzero(~listed)]
    return np.concatenate(places).astype(np.int64), np.repeat(rows, bits[rows])


class Block:
    """Documents of one block and their links."""

    def __init__(self, number: int):
        self.number, self.size, self.links = number, 0, 0
        self.linked = [np.empty(0, np.uint64)]
        self.waiting: list[tuple] = []
        self.characters = 0

    def add(self, doc_id: int | None, text: str, aligner: Aligner) -> None:
        found, row = aligner.align(text), (0, 0, 0, "")
        if found:
            a, b, a_last, b_last = found
            pairs = a[a_last].astype(np.uint64) << np.uint64(24) | b[b_last].astype(np.uint64)
            self.linked.append(pairs << np.uint64(16) | np.uint64(self.size))
            self.links += len(pairs)
            row = (len(a), len(b), len(pairs), aligner.groups(*found))
        self.waiting.append((self.size, doc_id, *row))
        self.characters += len(row[-1])
        self.size += 1

    def rows(self, columns: dict[str, pa.Array | list]) -> pa.RecordBatch:
        count = len(next(iter(columns.values())))
        columns["block"] = np.full(count, self.number)
        arrays = [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(count, f.type) for f in ROW]
        return pa.RecordBatch.from_arrays(arrays, schema=ROW)

    def documents(self) -> pa.RecordBatch:
        """The documents not yet written."""
        columns = list(zip(*self.waiting, strict=True)) or [()] * len(DOCUMENT)
        self.waiting, self.characters = [], 0
        return self.rows(dict(zip(DOCUMENT, columns, strict=True)))

    def finished(self) -> Iterator[pa.RecordBatch]:
        yield self.documents()
        yield from map(self.rows, inverted(np.concatenate(self.linked), self.size))


def alignment_index(
    docs: DataFrame, codec: Codec, pieces: Pieces, groups: Column | None = None, links: int = 1 << 21
) -> DataFrame:
    """The stored index of ``docs``, for ``pair_counts`` and ``document_scores``.

    It has a row for each document, with its place in a block, and one for each
    bitmap. ``groups`` is what to keep of the column ``groups``, the text
    ``a1,a2|b1;a3|b2,b3`` of each document's groups, by default all of it. A
    block ends with the document that brings it to ``links`` links.
    """
    ship_code()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, block = Aligner(codec, pieces), Block(TaskContext.get().partitionId() << 32)
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                block.add(doc_id.as_py(), text.as_py(), aligner)
                if block.links >= links or block.size == PLACES:
                    yield from block.finished()
                    block = Block(block.number + 1)
                elif block.characters >= 1 << 24:
                    yield block.documents()
        yield from block.finished()

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    rows = texts.mapInArrow(
        align,
        "block long, place int, doc_id long, n_a long, n_b long, n_groups long, groups string, "
        "a int, b int, digit int, bits long, documents binary",
    )
    return stored(rows.withColumn("groups", F.col("groups") if groups is None else groups), "token-index")


def pair_counts(index: DataFrame) -> DataFrame:
    """``(a, b, documents, links)``: in how many documents each pair of token
    ids is linked, and how often."""
    times = F.expr("CASE digit WHEN 0 THEN 1 ELSE shiftleft(1L, digit - 1) END")
    documents = F.sum(F.when(F.col("digit") == 0, F.col("bits")))
    bitmap = index.where("digit IS NOT NULL")
    return bitmap.groupBy("a", "b").agg(documents.alias("documents"), F.sum(F.col("bits") * times).alias("links"))


def document_scores(index: DataFrame) -> DataFrame:
    """``(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups)`` for
    each document of the index.

    ``n_a`` and ``n_b`` count its tokens; every group ends in one link.
    ``n_best`` counts links that are the most frequent one of their second
    token in the corpus, ties included, and ``count_sum`` adds up how often
    the pairs of all its links are linked there. Every row has a result,
    repeated and null doc_ids included. Null and empty texts, and those that
    either tokenizer changes, have no tokens: zeros and an empty ``groups``.
    """

    def totals(pairs: pa.Table) -> pa.Table:
        places, rows = places_of(pairs)
        digit, links, best = (pairs[name].to_numpy() for name in ("digit", "links", "best"))
        times = 1 << np.maximum(digit - 1, 0).astype(np.int64)
        sums = np.zeros((2, int(places.max()) + 1), np.int64)
        for total, score in zip(sums, (best * times, links * times), strict=True):
            np.add.at(total, places, score[rows])
        found = np.flatnonzero(sums[1])
        block = np.full(len(found), pairs["block"][0].as_py())
        return pa.table({"block": block, "place": found.astype(np.int32), "n_best": sums[0][found], "count_sum": sums[1][found]})

    highest = F.max("links").over(Window.partitionBy("b"))
    scored = pair_counts(index).select("a", "b", "links", (F.col("links") == highest).cast("long").alias("best"))
    postings = index.where("digit IS NOT NULL").select("block", "a", "b", "digit", "bits", "documents")
    returned = postings.join(scored, ["a", "b"]).drop("a", "b").groupBy("block")
    sums = returned.applyInArrow(totals, "block long, place int, n_best long, count_sum long")
    documents = index.where("place IS NOT NULL").select("block", *DOCUMENT)
    return documents.join(sums, ["block", "place"], "left").select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"),
        *[F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("n_best", "count_sum")],
        "groups",
    )

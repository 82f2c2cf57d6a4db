"""Words of a text as bytes, and their 64-bit hashes.

A word is a run of characters other than the space and the five control
characters U+0009 to U+000D. On UTF-8 bytes that is exactly ``bytes.split()``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

MIX = np.uint64(0x9E3779B97F4A7C15)
SPREAD = np.uint64(0xC2B2AE3D27D4EB4F)


class WordHashes(dict):
    """Hash of each word seen so far; starts afresh after ``limit`` words."""

    limit = 1_000_000

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """Hashes with every bit depending on all bits of ``values``."""
    values = (values ^ (values >> np.uint64(32))) * MIX
    values = (values ^ (values >> np.uint64(29))) * SPREAD
    return values ^ (values >> np.uint64(32))


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """One hash for each run of ``n`` consecutive words; none if there are fewer."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total = hashes[:count].copy()
    for i in range(1, n):
        total *= MIX
        total += hashes[i : i + count]
    return mixed(total)


def with_text(docs: DataFrame, *columns: str | Column) -> DataFrame:
    """``columns`` of ``docs`` and its texts as UTF-8 bytes, null as empty."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return docs.select(*columns, text.alias("text"))


def binaries(values: Iterable[bytes]) -> pa.Array:
    return pa.array(values, pa.binary())


def small_batches(batch: pa.RecordBatch, text: str = "text", most: int = 1 << 23) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` with about ``most`` bytes of text each, so that
    what a task builds from one slice stays small beside long texts."""
    sizes = np.cumsum(np.diff(_offsets(batch.column(text))))
    start = 0
    while start < batch.num_rows:
        before = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, before + most, "right")))
        yield batch.slice(start, end - start)
        start = end


def _offsets(texts: pa.Array) -> np.ndarray:
    lengths = texts.type in (pa.large_binary(), pa.large_string())
    kind = np.int64 if lengths else np.int32
    return np.frombuffer(texts.buffers()[1], kind)[texts.offset : texts.offset + len(texts) + 1]

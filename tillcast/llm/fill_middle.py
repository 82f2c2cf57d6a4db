"""Texts rearranged so that a model learns to fill in a missing middle.

A text is cut between lines into prefix, middle and suffix, and written with
the middle last. Where a line ends is looked up in a learned rank index: a few
straight segments predict every line's end from its number to within a fixed
error, and one stored byte a line corrects the prediction exactly. The index is
a small column beside the text, so texts can be cut anew for each pass over
them (``seed``) without being scanned for lines again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.words import binaries
from tillcast.session import ship_code

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: A prediction is at most this far below the true offset, and as far above.
ERROR = 127
#: Slopes are whole numbers of 1 / 2**SCALE characters a line.
SCALE = 16
SEGMENTS = "array<struct<rank: long, offset: long, slope: long>>"


def line_ends(text: bytes) -> np.ndarray:
    """0 and the end of each line of a text in UTF-8, counted in code points.
    Text after the last line feed is a line too."""
    units = np.frombuffer(text, np.uint8)
    ends = np.flatnonzero(units == 10) + 1
    if len(units) and units[-1] != 10:
        ends = np.r_[ends, len(units)]
    if not text.isascii():
        following = np.flatnonzero((units & 0xC0) == 0x80)  # bytes that begin no code point
        ends = ends - np.searchsorted(following, ends)
    return np.r_[0, ends]


def segments(offsets: np.ndarray) -> list[tuple[int, int, int]]:
    """``(rank, offset, slope)`` of straight lines, each as long as it stays
    within the error of ``offsets`` at all ranks up to the next one."""
    found, start = [], 0
    while start < len(offsets):
        base, length, most, least = int(offsets[start]), 64, np.inf, -np.inf
        slope, at = 0, start + 1
        while at < len(offsets):
            steps = np.arange(at, min(at + length, len(offsets))) - start
            rise = (offsets[at : at + length] - base) << SCALE
            low = np.maximum(np.maximum.accumulate(-((ERROR << SCALE) - rise) // steps + 1), least)
            high = np.minimum(np.minimum.accumulate((rise + (ERROR << SCALE)) // steps), most)
            fits = int(np.argmin(low <= high)) if (low > high).any() else len(steps)
            if fits:
                least, most = low[fits - 1], high[fits - 1]
                slope = int(least + most) // 2
            at += fits
            if fits < len(steps):
                break
            length *= 2
        found.append((start, base, slope))
        start = at
    return found


def predicted(found: list[tuple[int, int, int]], count: int) -> np.ndarray:
    """Offsets that the segments give for ranks up to ``count``."""
    ranks, bases, slopes = np.array(found, np.int64).T
    of = np.repeat(np.arange(len(ranks)), np.diff(np.r_[ranks, count]))
    return bases[of] + ((np.arange(count) - ranks[of]) * slopes[of] >> SCALE)


def with_line_index(docs: DataFrame) -> DataFrame:
    """``(doc_id, text, n, segments, residuals)``: each row of ``docs`` with
    its number of lines and the index of their ends.

    A null text counts as an empty one, which has no lines.
    """
    ship_code()

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("rank", "offset", "slope")]))
        for batch in batches:
            counts, lines, residuals = [], [], []
            for text in batch.column("text").cast(pa.binary()):
                ends = line_ends(text.as_py())
                found = segments(ends)
                counts.append(len(ends) - 1)
                lines.append([dict(zip(("rank", "offset", "slope"), part, strict=True)) for part in found])
                residuals.append((ends - predicted(found, len(ends)) + ERROR + 1).astype(np.uint8).tobytes())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(counts, pa.int64()), pa.array(lines, kind), binaries(residuals)],
                names=["doc_id", "text", "n", "segments", "residuals"],
            )

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(index, f"doc_id long, text string, n long, segments {SEGMENTS}, residuals binary")


def end_of(rank: Column) -> Column:
    """Code points before the end of line number ``rank``, from the index."""
    segment = F.element_at(F.filter("segments", lambda s: s["rank"] <= rank), -1)
    line = F.transform(
        F.array(segment), lambda s: s["offset"] + F.shiftright((rank - s["rank"]) * s["slope"], SCALE)
    )[0]
    residual = F.conv(F.hex(F.substring("residuals", (rank + 1).cast("int"), F.lit(1))), 16, 10).cast("long")
    return line + residual - (ERROR + 1)


def rearranged(indexed: DataFrame, seed: int = 7, rate: int = 100, suffix_first: int = 50) -> DataFrame:
    """``(doc_id, n, form, prefix_chars, middle_chars, output)`` for each row
    of ``with_line_index``.

    Both cuts are drawn from all line ends by a hash of ``seed`` and the
    doc_id (a null one counts as no digits). ``rate`` percent of texts are
    rearranged, ``suffix_first`` percent of them in form ``spm`` and the others
    in form ``psm``. Form ``plain`` is the text as it was, also for empty texts
    and those that hold a marker; its two lengths are null.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring("digest", 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    marked = F.lit(False)
    for marker in (PREFIX, SUFFIX, MIDDLE):
        marked |= F.contains("text", F.lit(marker))
    plain = (F.col("n") == 0) | marked | (draws[2] % 100 >= rate)
    form = F.when(plain, "plain").when(draws[3] % 100 < suffix_first, "spm").otherwise("psm")
    cuts = [draw % (F.col("n") + 1) for draw in draws[:2]]
    placed = (
        indexed.withColumn("digest", digest)
        .withColumns({"form": form, "first": F.least(*cuts), "second": F.greatest(*cuts)})
        .withColumns({"prefix_end": end_of(F.col("first")), "middle_end": end_of(F.col("second"))})
    )
    begin, end = F.col("prefix_end").cast("int"), F.col("middle_end").cast("int")
    prefix = F.concat(F.lit(PREFIX), F.substring("text", F.lit(1), begin))
    middle = F.concat(F.lit(MIDDLE), F.substring("text", begin + 1, end - begin))
    suffix = F.concat(F.lit(SUFFIX), F.substring("text", end + 1, F.length("text")))
    output = (
        F.when(F.col("form") == "psm", F.concat(prefix, suffix, middle))
        .when(F.col("form") == "spm", F.concat(suffix, prefix, middle))
        .otherwise(F.col("text"))
    )
    cut = F.col("form") != "plain"
    return placed.select(
        "doc_id",
        "n",
        "form",
        F.when(cut, F.col("prefix_end")).alias("prefix_chars"),
        F.when(cut, F.col("middle_end") - F.col("prefix_end")).alias("middle_chars"),
        output.alias("output"),
    )


def restored(output: Column, form: Column) -> Column:
    """The text that ``rearranged`` wrote as ``output`` in ``form``."""

    def between(start: str, end: str) -> Column:
        return F.substring_index(F.substring_index(output, end, 1), start, -1)

    middle = F.substring_index(output, MIDDLE, -1)
    return (
        F.when(form == "psm", F.concat(between(PREFIX, SUFFIX), middle, between(SUFFIX, MIDDLE)))
        .when(form == "spm", F.concat(between(PREFIX, MIDDLE), middle, between(SUFFIX, PREFIX)))
        .otherwise(output)
    )

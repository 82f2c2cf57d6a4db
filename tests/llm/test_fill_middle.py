"""Texts with the middle last, against a plain version of the same cuts."""

import hashlib
import re

import numpy as np
from pyspark.sql import functions as F

from tillcast.llm import fill_middle

SCHEMA = "doc_id long, text string, n int, segments string, digest string"


def plainly(doc_id, text, rate, suffix_first):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= rate:
        return (doc_id, len(lines), "plain", None, None, text, text)
    i, j = sorted(x % (len(lines) + 1) for x in h[:2])
    p, m, s = "".join(lines[:i]), "".join(lines[i:j]), "".join(lines[j:])
    form = "spm" if h[3] % 100 < suffix_first else "psm"
    output = f"<S>{s}<P>{p}<M>{m}" if form == "spm" else f"<P>{p}<S>{s}<M>{m}"
    return (doc_id, len(lines), form, len(p), len(m), output, text)


def test_rearranged_texts_equal_plain_cuts(spark):
    draw = np.random.default_rng(1)
    odd = ["", None, "\n", "\n\n\n", "one", "é\n" * 700, "a<P>b\nc", "x<\nS>y<\n<M\n>", "\r\n \x0b\n𝄞\n", "\x00\na"]
    texts = odd + ["\n".join("aé𝄞 " * int(k) for k in draw.pareto(0.7, 60).clip(0, 900)) for _ in range(150)]
    texts += ["a" * 200_000 + "\n" * 100_000 + "é" * 1_000_000]
    rows = [(i, t, 1, "s", "d") for i, t in enumerate(texts)] + [(3, "other\ntext", 1, None, None), (None, "a\nb\nc", 1, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    for rate, suffix_first in ((100, 50), (60, 20)):
        found = fill_middle.rearranged(fill_middle.with_line_index(docs), 7, rate, suffix_first)
        found = found.withColumn("restored", fill_middle.restored(F.col("output"), F.col("form"))).collect()
        assert sorted(map(repr, map(tuple, found))) == sorted(repr(plainly(i, t, rate, suffix_first)) for i, t, *_ in rows)


def test_index_is_exact_and_small():
    draw = np.random.default_rng(2)
    for sizes in (draw.integers(1, 120, 20_000), np.ones(5000, int), draw.integers(1, 100_000, 300), np.full(9000, 80)):
        ends = np.r_[0, np.cumsum(sizes)]
        found = fill_middle.segments(ends)
        gaps = ends - fill_middle.predicted(found, len(ends))
        assert np.abs(gaps).max() <= fill_middle.ERROR
    assert len(found) == 1


def test_empty_table_has_no_rows(spark):
    assert fill_middle.rearranged(fill_middle.with_line_index(spark.createDataFrame([], SCHEMA))).count() == 0

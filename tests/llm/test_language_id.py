"""Languages of made-up texts, and the parser against a plain search."""

import random

import numpy as np
from pyspark.sql import functions as F

from tillcast.llm import language_id

SCHEMA = "doc_id long, text string, lang string, known boolean, letters int, place int"


def plain_phrases(sample, text):
    count = 0
    for low in range(0, len(text), language_id.BLOCK):
        block, start = text[low : low + language_id.BLOCK], 0
        while start < len(block):
            end = start + 1
            while end < len(block) and block[start : end + 1] in sample:
                end += 1
            count, start = count + 1, end
    return count


def test_phrases_equal_a_plain_search():
    draw = random.Random(4)
    made = [bytes(draw.choices(letters, k=3000)) for letters in (b"ab ", b"abcd ", b"\xc3\xa9a")]
    texts = [b"", b"a", b"zz", b"ab" * 900, b"x" * 1024] + [bytes(draw.choices(b"abcdxy \xc3\xa9", k=draw.randrange(4000))) for _ in range(30)]
    texts += [made[0][500:2500], made[1][:1025]]
    parser = language_id.Parser([language_id.automaton(sample) for sample in made])
    offsets = np.cumsum([0, *map(len, texts)])
    found = parser.phrases(np.frombuffer(b"".join(texts), np.uint8), offsets)
    assert found.tolist() == [[plain_phrases(sample, text) for text in texts] for sample in made]


def invented(draw, syllables, words):
    return " ".join("".join(draw.choices(syllables, k=draw.randrange(1, 4))) for _ in range(words))


def test_languages_of_held_out_texts(spark):
    draw = random.Random(6)
    syllables = {"aa": ["ba", "lo", "mi", "ter"], "bb": ["bra", "lö", "mi", "chen"], "cc": ["да", "не", "ми", "ло"]}
    rows = [(i, invented(draw, syllables[lang], draw.choice([3, 30, 3000])), lang) for i, lang in enumerate(list(syllables) * 40)]
    rows += [(500, None, "aa"), (501, "", "bb"), (502, "12 -- 3", "aa"), (503, rows[0][1], None), (None, rows[1][1], "bb"), (0, rows[0][1], "aa")]
    docs = spark.createDataFrame([(*row, False, 1, 2) for row in rows], SCHEMA)
    found = language_id.languages(docs, F.col("doc_id") % 3 == F.col("doc_id") % 2).collect()
    assert len(found) == len(rows)
    right = {i: lang for i, _, lang in rows if i is not None and i < 500} | {503: "aa", None: "bb"}
    right |= dict.fromkeys((500, 501, 502), "und")
    assert {r.doc_id: r.lang_pred for r in found} == right
    assert all((r.score == 0) if r.lang_pred == "und" else (1 / 3 < r.score <= 1) for r in found)


def test_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, "some words", None, True, 1, 2)], SCHEMA)
    assert [tuple(r) for r in language_id.languages(docs, F.lit(False)).collect()] == [(1, False, "und", 0.0)]
    assert language_id.languages(docs.limit(0), F.lit(False)).count() == 0

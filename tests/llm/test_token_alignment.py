"""Links between two tokenizers' tokens, against a plain version with dictionaries."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillcast.llm import byte_bpe, token_alignment

SCHEMA = "doc_id long, text string, block int, place int, a int, links int"


def file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def both(spark):
    return byte_bpe.Codec(spark, file("byte_bpe_50k.tiktoken")), token_alignment.Pieces(spark, file("piece_bpe_32k.model"))


def plain(texts):
    """Each text's row, by the tokenizers' own libraries."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer, decoders

    first = Tokenizer.from_file(file("byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=file("piece_bpe_32k.model"))
    letters = byte_letters()
    found, counts = [], Counter()
    for text in texts:
        a = first.encode(" " + text, add_special_tokens=False) if text else None
        tokens_a = [(i, bytes(letters[c] for c in t)) for i, t in zip(a.ids, a.tokens, strict=True)] if text else []
        tokens_b = [
            (i, bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode())
            for i in (second.encode(text) if text else [])
            for p in [second.id_to_piece(i)]
        ]
        whole = (" " + (text or "")).encode()
        if any(b"".join(t for _, t in tokens) != whole for tokens in (tokens_a, tokens_b)):
            tokens_a = tokens_b = []
        ends_a, ends_b = ({n: k for k, n in enumerate(np.cumsum([len(t) for _, t in tokens]).tolist())} for tokens in (tokens_a, tokens_b))
        groups, links, i, j = [], [], 0, 0
        for end in sorted(ends_a.keys() & ends_b.keys()):
            k, m = ends_a[end] + 1, ends_b[end] + 1
            groups.append(",".join(str(t) for t, _ in tokens_a[i:k]) + "|" + ",".join(str(t) for t, _ in tokens_b[j:m]))
            links.append((tokens_a[k - 1][0], tokens_b[m - 1][0]))
            i, j = k, m
        counts.update(links)
        found.append((len(tokens_a), len(tokens_b), len(groups), links, ";".join(groups)))
    highest = Counter()
    for (_, b), count in counts.items():
        highest[b] = max(highest[b], count)
    rows = [
        (a, b, n, len(links), sum(counts[link] == highest[link[1]] for link in links), sum(counts[link] for link in links), groups)
        for a, b, n, links, groups in found
    ]
    return rows, counts, Counter(pair for *_, links, _ in found for pair in set(links))


def byte_letters():
    """The byte for each character of a byte-level vocabulary: printable ones
    stand for themselves, the others are numbered from 256."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(others)}


def test_links_and_counts_equal_a_plain_version(spark, both):
    draw = random.Random(3)
    words = ["the", "The", "token", "tokens", "é", "naïve", "日本", "x1", "  ", "\n", "\t", "<s>", "<|endoftext|>", "don't", "𝄞", "12345", "—"]
    texts = ["", None, " ", "a", "▁ changed", "\x00", "​﻿", "the the the the the"] + [
        draw.choice(["", " "]).join(draw.choices(words, k=draw.randrange(1, 300))) for _ in range(120)
    ]
    texts += [texts[20]] * 9
    rows = [(i if i != 11 else None, text, 1, 2, 3, 4) for i, text in enumerate(texts)] + [(9, "the token", 1, 2, 3, 4)]
    want, links, documents = plain([row[1] for row in rows])
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    for size in (1 << 21, 700):  # the second makes many blocks
        index = token_alignment.alignment_index(docs, *both, links=size)
        found = [tuple(r) for r in token_alignment.document_scores(index).collect()]
        assert Counter(found) == Counter((row[0], *expected) for row, expected in zip(rows, want, strict=True))
        pairs = token_alignment.pair_counts(index).collect()
        assert {(r.a, r.b): (r.documents, r.links) for r in pairs} == {pair: (documents[pair], links[pair]) for pair in links}


def test_kept_digest_and_empty_table(spark, both):
    docs = spark.createDataFrame([(1, "one word", 1, 2, 3, 4)], SCHEMA)
    index = token_alignment.alignment_index(docs, *both, groups=F.length("groups").cast("string"))
    assert token_alignment.document_scores(index).first().groups.isdigit()
    assert token_alignment.document_scores(token_alignment.alignment_index(docs.limit(0), *both)).count() == 0


def test_long_runs_of_blanks(spark, both):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(file("byte_bpe_50k.json"))
    ids = both[0].ids()
    for text in ("a" + " " * 30_000 + "b", "\n" * 20_000 + " b", " " * 25_000, "x  " + "\t " * 9000 + "1\n"):
        assert ids(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert len(ids("a" + " " * 2_000_000 + "b")) > 2

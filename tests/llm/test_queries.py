"""The corpus jobs on whole small tables, against plain Python versions."""

import hashlib
import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from tillcast.llm import byte_bpe, queries, secret_scan


def texts_of(spark, folder):
    rows = spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id", "text").collect()
    return {r.doc_id: r.text or "" for r in rows}


@pytest.fixture(scope="module")
def texts(spark, sf0001):
    return texts_of(spark, sf0001)


@pytest.fixture(scope="module")
def more_texts(spark, sf001):
    return texts_of(spark, sf001)


@pytest.fixture(scope="module")
def vectors(spark, sf0001):
    rows = spark.read.parquet(os.path.join(sf0001, "embeddings.parquet")).collect()
    found = {r.vec_id: (np.array(r.embedding, float), r.label) for r in rows if r.embedding and None not in r.embedding}
    return {i: (v / np.linalg.norm(v), label) for i, (v, label) in found.items() if np.isfinite(v).all() and v.any()}


def sha(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def listed(spans):
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def passes_luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def test_base_spans_of_secrets(spark, sf001, more_texts):
    assign = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    some = 0
    for row in queries.document_secrets(spark, sf001).collect():
        text = more_texts[row.doc_id]
        spans = [("assign", *m.span()) for m in re.finditer(assign, text) if len(m[2]) >= 6]
        spans += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        spans += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        counts = Counter(kind for kind, _, _ in spans)
        assert (row.n_assign, row.n_access, row.n_hex) == (counts["assign"], counts["access"], counts["hex"])
        ordered = listed(sorted(spans, key=lambda s: (s[1], ("assign", "access", "hex").index(s[0]))))
        assert row.base_sha256 == sha(ordered)
        assert set(filter(None, ordered.split(","))) <= set(row.spans.split(","))
        some += len(spans)
    assert some


def test_base_spans_of_personal_data(spark, sf0001, texts):
    def digits(match):
        return re.sub("[^0-9]", "", match[0])

    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) < 256 for part in m[0].split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and passes_luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    }
    some = Counter()
    for row in queries.document_personal_data(spark, sf0001).collect():
        spans = [
            (kind, *m.span()) for kind, (pattern, good) in kinds.items() for m in re.finditer(pattern, texts[row.doc_id]) if good(m)
        ]
        counts = Counter(kind for kind, _, _ in spans)
        assert [row[f"n_{kind}"] for kind in kinds] == [counts[kind] for kind in kinds]
        assert row.base_sha256 == sha(listed(spans))
        some += counts
    assert some["email"] and some["phone"]


def test_token_ids_and_pieces(spark, sf0001, texts):
    encoding = byte_bpe.Codec(spark, queries.tokenizer_file("byte_bpe_multi_50k.tiktoken")).encoding()
    rows = queries.document_token_ids(spark, sf0001).collect()
    assert {r.doc_id for r in rows} == set(texts)
    for row in rows:
        ids = np.array(encoding.encode_ordinary(texts[row.doc_id]), "<u4")
        assert (row.n_tokens, row.ids_sha256) == (len(ids), sha(ids.tobytes()))
        assert row.decoded_sha256 == sha(texts[row.doc_id])

    encoding = byte_bpe.Codec(spark, queries.tokenizer_file("byte_bpe_50k.tiktoken")).encoding()
    ids = {i: np.array([*encoding.encode_ordinary(text), 1], "<u4") for i, text in texts.items()}
    pieces = Counter()
    for row in queries.training_sequences(spark, sf0001).collect():
        own = ids[row.doc_id]
        assert row.doc_tokens == len(own)
        assert row.ids_crc32 == zlib.crc32(own[row.start : row.start + row.length].tobytes())
        pieces[row.doc_id] += row.length
    assert pieces == {i: len(own) for i, own in ids.items()}


def test_embeddings_against_all_pairs(spark, sf0001, vectors):
    ids = np.array(sorted(vectors))
    units = np.array([vectors[i][0] for i in ids])
    labels = np.array([-1 if vectors[i][1] is None else vectors[i][1] for i in ids])
    cosine = units @ units.T
    linked = (cosine >= 0.93) & (labels[:, None] == labels) & (labels >= 0)[:, None] & ~np.eye(len(ids), dtype=bool)
    want = dict(zip(ids.tolist(), linked.sum(axis=1).tolist(), strict=True))
    assert {r.vec_id: r.n_links for r in queries.duplicate_embeddings(spark, sf0001).collect() if r.vec_id in want} == want

    np.fill_diagonal(cosine, -2)
    found = {(r.query_id, r["rank"]): r.score for r in queries.nearest_embeddings(spark, sf0001).collect()}
    best = {(int(ids[q]), n + 1): s for q in np.flatnonzero(ids % 50 == 0) for n, s in enumerate(-np.sort(-cosine[q])[:5])}
    assert found.keys() == best.keys()
    assert np.mean([math.isclose(found[key], best[key], abs_tol=1e-9) for key in best]) >= 0.95


def test_held_out_documents_and_scores(spark, sf0001, texts):
    def left(doc_id, parts):
        return zlib.crc32(str(doc_id).encode()) % parts

    rows = queries.document_quality(spark, sf0001).collect()
    assert {r.doc_id: r.held_out for r in rows} == {i: left(i, 4) == 2 for i in texts}
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in rows)
    rows = queries.document_likelihoods(spark, sf0001).collect()
    assert {r.doc_id: r.held_out for r in rows} == {i: left(i, 5) == 1 for i in texts}
    assert sum(r.score - r.base_score for r in rows if r.held_out) > 0


def windows(text, n):
    words = text.encode().split()
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)}


def test_passages_and_links_against_all_texts(spark, sf0001, texts):
    first = {}
    for i in sorted(texts):
        for window in windows(texts[i], 50):
            first.setdefault(window, i)
    for row in queries.repeated_passages(spark, sf0001).collect():
        words = texts[row.doc_id].encode().split()
        gone = {p for s in range(len(words) - 49) if first[tuple(words[s : s + 50])] < row.doc_id for p in range(s, s + 50)}
        assert (row.n_words, row.n_removed) == (len(words), len(gone))
        assert row.kept_sha256 == sha(b" ".join(word for p, word in enumerate(words) if p not in gone))

    # Texts of fewer than five words link only with equal ones.
    sets = {i: windows(text, 5) or {tuple(text.encode().split())} - {()} for i, text in texts.items()}
    links = {i: sum(i != j and bool(a) and len(a & b) >= 0.8 * len(a | b) for j, b in sets.items()) for i, a in sets.items()}
    assert {r.doc_id: r.n_links for r in queries.similar_documents(spark, sf0001).collect()} == links


def test_pipeline_leaves_no_copies_passages_or_secrets(spark, sf001, more_texts):
    encoding = byte_bpe.Codec(spark, queries.tokenizer_file("byte_bpe_50k.tiktoken")).encoding()
    pieces = {}
    for row in corpus_pipeline.run(spark, sf001).collect():
        pieces.setdefault(row.doc_id, []).append((row.start, bytes(row.ids)))
    left = {}
    for doc_id, parts in pieces.items():
        *ids, end = np.frombuffer(b"".join(ids for _, ids in sorted(parts)), "<u4").tolist()
        assert end == 1
        left[doc_id] = encoding.decode(ids)
    assert set(left) < set(more_texts) and len(left) > len(more_texts) / 4
    assert any(left[i] == more_texts[i] for i in left)

    sets = {i: windows(more_texts[i], 5) for i in left}
    ids = sorted(i for i in left if sets[i])
    assert not [(i, j) for i in ids for j in ids if i < j and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])]
    assert any(list(secret_scan.found(more_texts[i])) for i in left)
    assert not any(list(secret_scan.found(text)) for text in left.values())
    # Every window of an input text that an earlier one holds is gone from it.
    first = {}
    for i in sorted(left):
        for window in windows(more_texts[i], 50):
            first.setdefault(window, i)
    assert all(first.get(window, i) == i for i in left for window in windows(left[i], 50))

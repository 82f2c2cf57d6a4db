"""Each operator on small made-up rows: nulls, empty and repeated texts, repeated
ids, extra columns and empty tables, against plain Python versions."""

import base64
import bz2
import gzip
import io
import math
import os
import random
import re
import tarfile
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillcast.llm import (
    byte_bpe,
    graph_search,
    language_model,
    lattice_dedup,
    ngram_join,
    packing,
    personal_data,
    quality,
    secret_scan,
    substring_dedup,
)

DOCS = "doc_id long, text string, id string, block int, same int, prefix int"


def documents(spark, texts):
    """Documents with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", 1, 2, 3) for i, t in texts], DOCS)


def prose(seed, words):
    return " ".join(random.Random(seed).choices([f"w{i}" for i in range(400)], k=words))


def edited(text, *at):
    words = text.split()
    for i in at:
        words[i] = "edited"
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    base, other = prose(1, 400), prose(2, 300)
    passage = prose(3, 70)
    return [
        (1, base), (2, base), (3, edited(base, 10)), (4, edited(base, 10, 200)), (5, other),
        (6, prose(4, 40) + " " + passage + " " + prose(5, 30)), (7, passage + "\n\t" + prose(6, 90)),
        (8, ""), (9, None), (10, "one two"), (11, "one  two"), (12, "a"), (5, other), (None, passage),
        (13, "long " * 3000), (14, "é" * 3000), (15, prose(9, 30) + " long" * 200 + " " + prose(10, 60)), (16, "on and " * 90),
        (17, "so on and " + "on and " * 60 + prose(11, 9)),
    ]


@pytest.fixture(scope="module")
def codec(spark):
    return byte_bpe.Codec(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def shingles(text):
    words = (text or "").encode().split()
    n = min(5, max(1, len(words)))
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)}


def test_similar_documents_match_all_pairs(spark, texts):
    sets = {i: shingles(t) for i, t in texts if i is not None}
    links = {i: {j for j in sets if j != i and sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])} for i in sets}
    for options in ({}, {"bucket_rows": 1}):  # the second splits every shared bucket
        got = {r.doc_id: r for r in ngram_join.similar_documents(documents(spark, texts), **options).collect()}
        assert {i: r.n_links for i, r in got.items()} == {i: len(v) for i, v in links.items()}
        assert [got[i].class_id for i in (1, 2, 3, 4, 5, 8, 9, 10, 11, 12)] == [1, 1, 1, 1, 5, 8, 9, 10, 10, 12]


def test_chance_of_a_shared_path():
    draw = np.random.default_rng(3)
    whole = np.unique(draw.integers(0, 1 << 63, 100).astype(np.uint64))
    part = whole[:80]
    for levels in (1, 2):
        shared = 0
        for seed in draw.integers(0, 1 << 63, 3000).astype(np.uint64):
            paths = [np.array([seed])] * 2
            for _ in range(levels):
                paths = [ngram_join.chosen(p, tokens, 0.8)[0] for p, tokens in zip(paths, (whole, part), strict=True)]
            shared += bool(np.intersect1d(*paths).size)
        assert shared / 3000 == pytest.approx(ngram_join.shared_in_run(levels), abs=0.04)


def test_repeats_match_all_windows(spark, texts):
    def order(i):
        return math.inf if i is None else i

    first = {}
    for i, t in texts:
        words = (t or "").encode().split()
        for s in range(len(words) - 49):
            key = tuple(words[s : s + 50])
            first[key] = min(first.get(key, math.inf), order(i))
    want = Counter()
    for i, t in texts:
        words = (t or "").encode().split()
        gone = {p for s in range(len(words) - 49) if first[tuple(words[s : s + 50])] < order(i) for p in range(s, s + 50)}
        want[i, len(words), len(gone), b" ".join(w for p, w in enumerate(words) if p not in gone)] += 1
    for group_rows in (50_000, 1):  # the second lengthens every prefix
        found = substring_dedup.without_repeats(documents(spark, texts), group_rows=group_rows)
        assert Counter((r.doc_id, r.n_words, r.n_removed, bytes(r.kept)) for r in found.collect()) == want


def test_chunked_encoding_equals_whole(spark, codec, texts):
    encoding = codec.encoding()
    odd = [*texts, (20, "a" * 3000 + "  b\n\n\n   c " * 300), (21, "\n" * 2000 + "x y " * 900), (22, "<|endoftext|>")]
    found = byte_bpe.decoded(byte_bpe.encoded(documents(spark, odd), codec, chunk=700, overlap=60), codec)
    want = Counter((i, tuple(encoding.encode_ordinary(t or "")), (t or "").encode()) for i, t in odd)
    assert Counter((r.doc_id, tuple(np.frombuffer(r.ids, "<u4").tolist()), bytes(r.bytes)) for r in found.collect()) == want


def test_packing_keeps_every_id_once(spark, codec, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    unique = [(i, t) for i, t in texts if i not in (None, 5)]
    rows = packing.packed(documents(spark, unique), codec).toPandas()
    for i, t in unique:
        pieces = rows[rows.doc_id == i].sort_values("start")
        ids = tokenizer.encode(t or "", add_special_tokens=False).ids + [1]
        assert np.frombuffer(b"".join(pieces.ids), "<u4").tolist() == ids
        assert pieces.start.tolist() == [0, *np.cumsum(pieces.length)[:-1]]
    for _, pieces in rows.sort_values("offset").groupby("sequence_id"):
        assert pieces.offset.tolist() == [0, *np.cumsum(pieces.length)[:-1]]
        assert pieces.length.sum() <= 2048
    sizes = rows.groupby("sequence_id").length.sum()
    assert sum(2048 - n for n in sizes if n & (n - 1)) < 0.02 * sizes.sum()


def test_base_score_and_gain_on_held_out(spark, texts):
    docs = documents(spark, texts + [(100 + i, prose(i, 200)) for i in range(60)])
    rows = language_model.score_texts(docs, F.col("doc_id") % 5 == 1).collect()
    counts = Counter()
    words = {}
    for r in docs.collect():
        words[r.doc_id] = [*(r.text or "").encode().lower().split(), b"\n"]
        if r.doc_id is None or r.doc_id % 5 != 1:
            counts.update(words[r.doc_id])
    total, distinct = sum(counts.values()), len(counts)
    assert len(rows) == docs.count()
    for r in rows:
        own = words[r.doc_id]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in own)
        assert r.base_score == pytest.approx(base)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert math.isfinite(r.score) and r.score < 0


def test_a_thousand_frequent_words_have_symbols_of_their_own(spark):
    words = spark.range(1500).select(F.col("id").cast("string").cast("binary").alias("word"), (2000 - F.col("id")).alias("count"), F.lit(True).alias("first"))
    symbols = Counter(r.symbol for r in language_model.symbols_of(words).collect() if int(r.word) < 1024)
    assert len(symbols) == 1024


def test_embedding_links_match_all_pairs(spark):
    draw = np.random.default_rng(5)
    centres = draw.standard_normal((20, 64))
    noise = draw.standard_normal((120, 64)) * draw.choice([0.1, 0.25], (120, 1))
    rows = [(i, (centres[i % 20] + noise[i]).tolist(), i % 20 % 3) for i in range(120)]
    rows += [(200, rows[0][1], 0), (201, rows[0][1], 1), (202, rows[0][1], None), (203, None, 0), (204, [0.0] * 64, 0),
             (205, [float("nan")] * 64, 0), (206, [None] * 64, 0), (207, [1.0], 0), (208, [], 0), rows[3], (None, rows[0][1], 0)]
    data = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    good = {i: (np.array(v) / np.linalg.norm(v), g) for i, v, g in rows if i is not None and i < 202}
    want = {i: sum(j != i and g == h and v @ w >= 0.93 for j, (w, h) in good.items()) for i, (v, g) in good.items()}
    got = {r.vec_id: r for r in lattice_dedup.similar_embeddings(data).collect()}
    assert {i: r.n_links for i, r in got.items()} == {i: want.get(i, 0) for i in {r[0] for r in rows} - {None}}
    assert got[200].component_id == 0 and got[202].kept and got[203].kept

    found = graph_search.nearest(data, data.where("vec_id = 200")).collect()
    exact = sorted((-(good[200][0] @ v), i) for i, (v, _) in {**good, 202: good[200]}.items() if i != 200)[:5]
    assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"])][:3] == [0, 201, 202]
    assert [r.score for r in sorted(found, key=lambda r: r["rank"])] == pytest.approx([-s for s, _ in exact])


def test_secrets_in_layers(spark):
    # Invented credentials, plain and encoded.
    plain = 'é password = "hunter22222" x'
    packed = base64.b64encode(gzip.compress(b"api_key: abcdef12345")).decode()
    twice = base64.b64encode(b"see " + base64.b64encode(zlib.compress(b"token=abcdef12345"))).decode()
    escaped = "say %70assword%3Dabcdefgh and \\u0041KIAABCDEFGHIJKLMNOPQRS"
    docs = documents(spark, [(1, plain), (2, packed), (3, twice), (4, escaped), (5, None), (6, "secret: abc"), (7, "f" * 30)])
    rows = {r.doc_id: r for r in secret_scan.secrets(docs).collect()}
    spans = {i: ([tuple(s) for s in r.plain], [tuple(s) for s in r.decoded]) for i, r in rows.items()}
    assert spans[1] == ([("assign", 2, 26)], []) or spans[1][0][0][:2] == ("assign", 2)
    assert spans[2] == ([], [("assign", 0, len(packed))])
    assert spans[3] == ([], [("assign", 0, len(twice))])
    assert spans[4] == ([], [("assign", 4, 25), ("access", 30, len(escaped))])
    assert spans[5] == spans[6] == ([], [])
    assert spans[7] == ([("hex", 0, 30)], [])
    found = secret_scan.secrets(docs)
    masked = found.select("doc_id", secret_scan.masked(F.col("text"), F.concat("plain", "decoded"), "#").alias("text"))
    assert dict(masked.collect())[4] == "say # and #"


def covered(text):
    """The parts of ``text`` in which a secret is found."""
    plain, inner, oversized = secret_scan.scan(text, 1 << 25)
    assert not oversized
    return {text[start:end] for _, start, end in plain + inner}


def test_secret_encoded_twice_in_one_text():
    # An invented credential.
    part = base64.b64encode(b"token=abcdef12345 for tests").decode()
    text = f"first {part} then {part} and %41"
    spans = sorted(secret_scan.scan(text, 1 << 25)[1])
    second = text.rindex(part)
    assert spans == [("assign", 6, 6 + len(part)), ("assign", second, second + len(part))]


def test_secrets_in_wrapped_base64():
    # Invented credentials among invented words.
    filler = prose(7, 300)
    for data in (gzip.compress(f"{filler} token=abcdef12345 {filler}".encode()), b"x" * 50 + b" token=abcdef12345 " + b"y" * 60):
        for line_end in ("\n", "\r\n", "\n  "):
            block = base64.encodebytes(data).decode().strip().replace("\n", line_end)
            assert block in covered(f"see\n{block}\n\nthe end")
            assert any(block in part for part in covered(f"key: {block}\nthe end"))
    values = [base64.b64encode(zlib.compress(b"token=abcdef1234%d" % i)).decode().rstrip("=") for i in range(3)]
    assert covered("\n".join(["A" * len(values[0]), *values]))


def test_secrets_in_encoded_bytes_that_are_not_plain_text():
    # An invented credential.
    secret = "user: é\ntoken = abcdef12345\n"
    archive = io.BytesIO()
    with tarfile.open(fileobj=archive, mode="w") as files:
        member = tarfile.TarInfo("settings.txt")
        member.size = len(secret.encode("utf-16"))
        files.addfile(member, io.BytesIO(secret.encode("utf-16")))
    tar = archive.getvalue()
    for data in (tar, gzip.compress(tar), secret.encode("utf-16-le"), secret.encode("utf-16-be"), b"\xff\x01" + secret.encode()):
        part = base64.b64encode(data).decode()
        assert covered(f"see {part} here") == {part}
    harmless = base64.b64encode(gzip.compress(tar.replace("token".encode("utf-16-le"), "taken".encode("utf-16-le")))).decode()
    assert not covered(f"see {harmless} here")


def test_secrets_in_large_compressed_parts():
    # An invented credential, plain and encoded, at places around the ends of blocks.
    part = base64.b64encode(gzip.compress(prose(8, 900).encode() + b" token=abcdef12345")).decode()
    for secret in ("token=abcdef12345", part):
        for before in (0, 65_000, 131_060, 300_000):
            log = b"a line, " * (before // 8) + secret.encode() + b", a line" * 40_000
            for data in (gzip.compress(log), gzip.compress(gzip.compress(log, 0)), bz2.compress(log)):
                large = base64.b64encode(data).decode()
                assert secret_scan.scan(f"see {large} here", 1 << 17) == ([], [("assign", 4, 4 + len(large))], False)
    whole = base64.b64encode(gzip.compress(b"A" * 1_000_000)).decode()
    assert secret_scan.scan(whole, 1 << 17) == ([], [("oversized", 0, len(whole))], True)


def test_secrets_in_deeply_nested_escapes():
    # An invented credential; every escape but the innermost encodes the start of the next.
    for start, step, char in (("%", "25", "3D"), ("\\u", "005cu", "003D"), ("%", "5cx25", "3D"), ("\\x", "5cx", "3D")):
        for depth in (1, 5, 6, 7, 20, 100_000 // len(step)):
            text = f"see token{start}{step * depth}{char}abcdef12345 here"
            plain, inner, _ = secret_scan.scan(text, 1 << 25)
            assert ("assign", 4, len(text) - 5) in plain + inner, (start, depth)
    inner_first = "token%" + "3%" * 20_000 + "3" * 20_000 + "D"
    assert secret_scan.unfolded(inner_first.replace("%3", "%33", 1))[0].startswith("token")
    hidden = base64.b64encode(f"token%{'25' * 50_000}3Dabcdef12345".encode()).decode()
    assert covered(f"see {hidden} here") >= {hidden}


def test_personal_data_checks(spark):
    text = "é email a.b@c.de, IBAN GB82 WEST 1234 5698 7654 32 card 4111-1111-1111-1111 or 4111111111111112 ip 10.0.0.1 300.1.1.1 +1 (555) 555-0100"
    row = personal_data.personal_data(documents(spark, [(1, text), (2, None)])).orderBy("doc_id").collect()
    found = {kind.name: [text[s.start : s.end] for s in row[0][kind.name]] for kind in personal_data.KINDS}
    assert found == {
        "email": ["a.b@c.de"], "ip": ["10.0.0.1"], "card": ["4111-1111-1111-1111"], "phone": ["+1 (555) 555-0100"],
        "account": ["GB82 WEST 1234 5698 7654 32"],
    }
    assert row[0].email[0].score == pytest.approx(1.0)
    assert not any(row[1][kind.name] for kind in personal_data.KINDS)


def test_personal_data_by_the_thousand(spark):
    # Invented addresses; context reaches back over earlier matches.
    parts = [f"a{i}@b.cd" if i % 7 else f"é e-mail 10.0.0.{i % 256} +1 555 {i:07d}" for i in range(50_000)]
    text = ", ".join(parts)
    row = personal_data.personal_data(documents(spark, [(1, text), (2, "host 1.1.1.1 1.1.1.2 1.1.1.3 1.1.1.4 1.1.1.5 1.1.1.6 1.1.1.7")])).orderBy("doc_id").collect()
    emails = [m.span() for m in re.finditer(r"[a-z0-9]+@b\.cd", text)]
    assert [(s.start, s.end) for s in row[0].email] == emails
    assert [s.score > 0.9 for s in row[0].email] == ["e-mail" in text[max(0, start - 40) : start] for start, _ in emails]
    assert [text[s.start : s.end] for s in row[0].ip] == re.findall(r"10\.0\.0\.[0-9]+", text)
    assert [round(s.score, 1) for s in row[1].ip] == [0.7] * 5 + [0.5] * 2


def test_account_numbers_before_words_and_each_other(spark):
    # Example numbers as printed in descriptions of the format.
    numbers = ["ES91 2100 0418 4502 0005 1332", "AT61 1904 3002 3457 3201", "BE68 5390 0754 7034", "SE4550000000058398257466"]
    text = f"{numbers[0]} BIC {numbers[1]} {numbers[2]} 2027 {numbers[3]} EUR"
    row = personal_data.personal_data(documents(spark, [(1, text)])).first()
    assert [text[s.start : s.end] for s in row.account] == numbers


def test_quality_on_held_out_texts(spark):
    texts = [(i, prose(i, 60) if i % 2 else "buy " * 20 + prose(i, 20)) for i in range(400)] + [(900, None)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(400)], "doc_id long, quality int")
    rows = quality.quality_scores(documents(spark, texts), labels, F.col("doc_id") % 4 > 1).collect()
    held = [(r.score > 0.5) == bool(r.doc_id % 2) for r in rows if r.held_out and r.doc_id < 400]
    assert len(rows) == 401 and len(held) == 200 and sum(held) >= 190


def test_empty_tables(spark, codec):
    docs = documents(spark, [])
    labels = spark.createDataFrame([], "doc_id long, quality int")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    results = [
        language_model.score_texts(docs, F.lit(False)),
        lattice_dedup.similar_embeddings(vectors),
        secret_scan.secrets(docs),
        byte_bpe.encoded(docs, codec),
        quality.quality_scores(docs, labels, F.lit(False)),
        graph_search.nearest(vectors, vectors),
        ngram_join.similar_documents(docs),
        personal_data.personal_data(docs),
        substring_dedup.without_repeats(docs),
        packing.packed(docs, codec),
    ]
    assert [r.count() for r in results] == [0] * 10

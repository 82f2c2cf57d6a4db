"""The operators applied to the tables of a folder.

Each function reads its whole table and returns one row for each document,
vector, piece or result, with digests in place of long values.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm import (
    byte_bpe,
    fill_middle,
    graph_search,
    language_id,
    language_model,
    lattice_dedup,
    ngram_join,
    packing,
    personal_data,
    quality,
    secret_scan,
    substring_dedup,
    token_alignment,
)
from tillcast.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """A file of the folder of tokenizers named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def one_of(parts: int, which: int) -> Column:
    """Holds out the documents whose checksum of the doc_id leaves ``which``."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == which


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def document_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log probability of every document under a model of the documents not held out."""
    return language_model.score_texts(read_table(spark, sf_dir, "documents"), one_of(5, 1))


def duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and components of near-duplicate vectors of one label."""
    return lattice_dedup.similar_embeddings(read_table(spark, sf_dir, "embeddings"))


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets of every document, plain and encoded."""
    found = secret_scan.secrets(read_table(spark, sf_dir, "documents"))
    kinds = F.array(*[F.lit(kind) for kind in secret_scan.KINDS])

    def before(a: Column, b: Column) -> Column:
        def key(span: Column) -> Column:
            return F.struct(span["start"], F.array_position(kinds, span["kind"]), span["end"])

        return F.when(key(a) < key(b), -1).when(key(a) > key(b), 1).otherwise(0)

    return found.select(
        "doc_id",
        *[count_of(F.col("plain"), kind).alias(f"n_{kind}") for kind in secret_scan.KINDS],
        F.sha2(spans_text(F.col("plain")), 256).alias("base_sha256"),
        spans_text(F.array_sort(F.concat("plain", "decoded"), before)).alias("spans"),
        "oversized",
    )


def document_token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    codec = byte_bpe.Codec(spark, tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    found = byte_bpe.decoded(byte_bpe.encoded(read_table(spark, sf_dir, "documents"), codec), codec)
    return found.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"),
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document, learned from labels not held out."""
    scored = quality.quality_scores(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"), one_of(4, 2)
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five vectors nearest to every fiftieth one."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return graph_search.nearest(vectors, vectors.where("vec_id % 50 = 0"))


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and classes of near-duplicate documents."""
    return ngram_join.similar_documents(read_table(spark, sf_dir, "documents"))


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data of every document."""
    found = personal_data.personal_data(read_table(spark, sf_dir, "documents"))
    base = ("email", "ip", "card", "phone")
    joined = found.select(
        "doc_id", F.concat(*base).alias("base"), F.concat(*[kind.name for kind in personal_data.KINDS]).alias("every")
    )
    return joined.select(
        "doc_id",
        *[count_of(F.col("base"), kind).alias(f"n_{kind}") for kind in base],
        F.sha2(spans_text(F.col("base")), 256).alias("base_sha256"),
        spans_text(F.col("every")).alias("spans"),
        F.transform("every", lambda s: s["score"]).alias("scores"),
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without passages of earlier ones."""
    found = substring_dedup.without_repeats(read_table(spark, sf_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def training_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every piece of every document and its place in a training sequence."""
    codec = byte_bpe.Codec(spark, tokenizer_file("byte_bpe_50k.tiktoken"))
    found = packing.packed(read_table(spark, sf_dir, "documents"), codec)
    return found.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learned from documents not held out."""
    return language_id.languages(read_table(spark, sf_dir, "documents"), one_of(5, 0))


def middle_last_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its middle last, and rebuilt from that."""
    found = fill_middle.rearranged(fill_middle.with_line_index(read_table(spark, sf_dir, "documents")))
    whole = fill_middle.restored(F.col("output"), F.col("form"))
    return found.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(whole, 256).alias("restored_sha256"),
    )


def aligned_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document."""
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    index = token_alignment.alignment_index(
        read_table(spark, sf_dir, "documents"),
        byte_bpe.Codec(spark, tokenizer_file("byte_bpe_50k.tiktoken")),
        token_alignment.Pieces(spark, tokenizer_file("piece_bpe_32k.model")),
        groups=digest,
    )
    return token_alignment.document_scores(index).withColumnRenamed("groups", "groups_sha256")

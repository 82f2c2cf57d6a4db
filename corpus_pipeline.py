"""From raw documents to packed training sequences, in five stages.

Poor texts go, then all but one of each group of near-duplicates, then
passages that an earlier document holds; secrets are masked, and what is left
is packed. Each stage reads the table that the one before it wrote.

``run(spark, folder)`` applies them to the folder's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm import byte_bpe, ngram_join, packing, quality, secret_scan, substring_dedup
from tillcast.llm.queries import tokenizer_file
from tillcast.llm.tables import stored
from tillcast.sources.tables import read_table

#: Texts less likely than this to be good are rejected.
LEAST_QUALITY = 0.5
MASK = "[secret]"


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality classifier rejects."""
    scored = quality.quality_scores(docs, read_table(spark, sf_dir, "labels"), F.lit(False))
    rejected = scored.groupBy("doc_id").agg(F.max("score").alias("best")).where(F.col("best") < LEAST_QUALITY)
    return docs.join(rejected.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    copies = ngram_join.similar_documents(docs).where("not kept")
    return docs.join(copies.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def with_new_texts(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """Puts the texts of ``changed`` ``(doc_id, text_id, new_text)`` in place of
    those with that doc_id and digest."""
    columns = docs.columns
    changed = changed.dropDuplicates(["doc_id", "text_id"]).select(
        F.col("doc_id").alias("changed_doc"), F.col("text_id").alias("changed_text"), F.struct("new_text").alias("changed_to")
    )
    digest = F.unhex(F.md5(F.coalesce(docs["text"], F.lit(""))))
    found = docs["doc_id"].eqNullSafe(changed["changed_doc"]) & (digest == changed["changed_text"])
    text = F.when(changed["changed_to"].isNotNull(), changed["changed_to"]["new_text"]).otherwise(docs["text"])
    new = {"text": text.alias("text")}
    if "n_chars" in columns:
        chars = F.when(changed["changed_to"].isNotNull(), F.length(text).cast(docs.schema["n_chars"].dataType))
        new["n_chars"] = chars.otherwise(docs["n_chars"]).alias("n_chars")
    return docs.join(changed, found, "left").select(*[new.get(name, docs[name]) for name in columns])


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages of 50 words or more that an earlier document holds. A
    document of which nothing is left stays, with an empty text."""
    found = substring_dedup.without_repeats(docs).where("n_removed > 0")
    return with_new_texts(docs, found.select("doc_id", "text_id", F.col("kept").cast("string").alias("new_text")))


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Masks secrets, and encoded parts of a text that hold one."""
    spans = F.concat("plain", "decoded")
    found = secret_scan.secrets(docs).where(F.size(spans) > 0)
    new_text = secret_scan.masked(F.col("text"), spans, MASK)
    return with_new_texts(docs, found.select("doc_id", F.unhex(F.md5("text")).alias("text_id"), new_text.alias("new_text")))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents in training sequences of 2048."""
    return packing.packed(docs, byte_bpe.Codec(spark, tokenizer_file("byte_bpe_50k.tiktoken")))


STAGES = [
    ("quality classifier", good_documents),
    ("n-gram join", one_of_each_group),
    ("substring dedup", without_repeated_passages),
    ("secret scan", without_secrets),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs

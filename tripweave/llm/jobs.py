"""The corpus operators applied to the tables of one folder.

Each job takes the session and the folder that holds ``<name>.parquet`` tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from tripweave.llm import (exact_dedup, main_text, near_dedup, packing, quality_rules, sentence_pieces, sharding,
                           simhash_dedup, toxicity, url_reputation)

TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"

URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow",
             "net/es/": "block", "net/fr/": "block"}
SHARDS = [f"shard-{i:03d}" for i in range(256)]

#: A page's url ends in the number of the document it shows.
_DOCUMENT_NUMBER = r"/(\d+)[^/?#]*/?(?:[?#].*)?$"


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file() -> str:
    """The packing tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the one that stands for all texts equal to it."""
    found = exact_dedup.exact_duplicates(read(spark, tables_dir, "documents"), hash_all=True)
    return found.select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256")


def _held_out(doc_id: F.Column) -> F.Column:
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def toxicity_model(spark: SparkSession, tables_dir: str) -> toxicity.ToxicityModel:
    """Model of ``labels.toxic`` learnt from the two thirds of labelled documents not held out."""
    labels = read(spark, tables_dir, "labels").filter(~_held_out(F.col("doc_id")))
    return toxicity.learn_toxicity(read(spark, tables_dir, "documents"), labels)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score and decision of every document."""
    score = toxicity.toxicity_score(F.col("text"), toxicity_model(spark, tables_dir))
    scored = read(spark, tables_dir, "documents").select("doc_id", _held_out(F.col("doc_id")).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= toxicity.DECISION).cast("int"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document, by the word pairs that documents share."""
    return near_dedup.near_duplicates(read(spark, tables_dir, "documents"), shingle_words=2)


def documents_by_fingerprint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group it forms with close ones."""
    return simhash_dedup.simhash_duplicates(read(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics and quality verdict of every document."""
    return quality_rules.quality_verdicts(read(spark, tables_dir, "documents"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every piece of every tokenised document with its place in a training sequence."""
    return packing.pack_documents(read(spark, tables_dir, "documents"), tokenizer_file())


def _shown_documents(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """Pages with the number of the document they show (null if the url names none)."""
    number = F.try_to_number(F.regexp_extract("url", _DOCUMENT_NUMBER, 1), F.lit("9" * 18)).cast("long")
    return read(spark, tables_dir, "pages").select(*columns, number.alias("doc_id"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by rule, or else by its host's record of good pages.

    A page's outcome is good if the document it shows is labelled of good quality and not toxic.
    """
    labels = read(spark, tables_dir, "labels").select(
        "doc_id", ((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).alias("good"))
    host, _ = url_reputation.url_parts(F.col("url"))
    outcomes = _shown_documents(spark, tables_dir, "url").join(labels, "doc_id").select(host.alias("host"), "good")
    return url_reputation.judge_urls(read(spark, tables_dir, "pages"), outcomes, URL_RULES)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page, by a model of pages whose document is in the corpus."""
    sample = _shown_documents(spark, tables_dir, "page_id").filter("doc_id is not null").orderBy(F.xxhash64("page_id"), "page_id").limit(1_000)
    html = read(spark, tables_dir, "pages").select("page_id", "html").join(F.broadcast(sample), "page_id")
    labelled = read(spark, tables_dir, "documents").select("doc_id", "text").join(F.broadcast(html), "doc_id")
    text = main_text.main_text(F.col("html"), main_text.learn_page_model(labelled))
    return read(spark, tables_dir, "pages").select("page_id", "url", text.alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training shard of every document."""
    return sharding.assign_shards(read(spark, tables_dir, "documents"), SHARDS)


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SentencePiece ids of every document, and whether decoding them restores its text."""
    vocabulary = sentence_pieces.PieceVocabulary.from_model(os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))
    coded = read(spark, tables_dir, "documents").select(
        "doc_id", sentence_pieces.encode_checked(F.col("text"), vocabulary).alias("coded"))
    return coded.select("doc_id", (F.length("coded.ids") / 4).cast("long").alias("n_pieces"), "coded.ids", "coded.restored")

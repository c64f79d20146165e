"""Training corpus from raw documents: drop toxic and poor texts, then copies, then pack.

Each stage takes (spark, docs, tables_dir) and returns the documents it keeps with their columns
unchanged; the last one returns packed sequences.  A scheduler can write every stage's result as
Parquet and restart from the last one written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripweave.llm import exact_dedup, jobs, near_dedup, packing, quality_rules, toxicity
from tripweave.session import work_path


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return toxicity.drop_toxic(docs, jobs.toxicity_model(spark, tables_dir))


def without_poor(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return quality_rules.drop_low_quality(docs)


def without_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return exact_dedup.drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return near_dedup.drop_near_duplicates(docs)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return packing.pack_documents(docs, jobs.tokenizer_file())


STAGES = [
    ("toxicity", without_toxic),
    ("quality rules", without_poor),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table, writing each result to the shared work folder."""
    docs = jobs.read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = work_path(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

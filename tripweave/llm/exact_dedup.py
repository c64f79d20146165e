"""Exact duplicates by progressive refinement: length, then prefix hash, then full hash.

Most texts are told apart by the length and the first characters of their normalised form.
One pre-aggregated count over these two finds the few groups that could hold equal texts, and
only the rows of these groups are hashed in full.  Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tripweave.llm.frames import ASCII_SPACES, free_name, settled

PREFIX_CHARS = 64


def normalised(text) -> F.Column:
    """The text without ASCII white space; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), ASCII_SPACES, "")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     hash_all: bool = False) -> DataFrame:
    """Per input row: the id, ``keep_id``, ``group_size`` and ``text_sha256``.

    Texts are equal when they are identical without white space.  The row with the most
    characters in its original text stays, then the one with the smallest id.  ``text_sha256``
    is null for texts that length or prefix already proved unique, unless ``hash_all`` asks
    for a digest of every row.  Null and empty texts are equal to each other; an id on
    several rows gives one result row for each.  An empty table gives an empty result.
    """
    rows = docs.select(F.col(id_col).alias("row_id"), F.length(F.coalesce(text_col, F.lit(""))).alias("chars"),
                       normalised(F.col(text_col)).alias("body"))
    rows = rows.select("*", F.length("body").alias("size"),
                       F.xxhash64(F.substring("body", 1, PREFIX_CHARS)).alias("prefix"))
    shared = settled(rows.groupBy("size", "prefix").count().filter("count > 1")
                     .select("size", "prefix", F.lit(True).alias("shared")))
    digest = F.sha2("body", 256)
    if hash_all:  # hashed before the join, so that no text is shuffled with it
        slim = rows.select("row_id", "chars", "size", "prefix", digest.alias("sha")).join(
            shared, ["size", "prefix"], "left")
    else:
        slim = rows.join(shared, ["size", "prefix"], "left").withColumn("sha", F.when(F.col("shared"), digest))
    slim = slim.select("row_id", "chars", "sha", F.coalesce("shared", F.lit(False)).alias("shared"))

    first = F.min(F.struct((-F.col("chars")).alias("less"), "row_id"))
    groups = settled(slim.filter("shared").groupBy("sha").agg(first.alias("first"), F.count("*").alias("n"))
                     .filter("n > 1").select("sha", F.col("first.row_id").alias("keeper"), "n"))
    return slim.join(groups, "sha", "left").select(
        F.col("row_id").alias(id_col), F.coalesce("keeper", "row_id").alias("keep_id"),
        F.coalesce("n", F.lit(1)).cast("long").alias("group_size"), F.col("sha").alias("text_sha256"))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with one row for each distinct text; columns unchanged.

    Only ids and digests of dropped rows travel to the documents.  Rows that repeat an id with
    equal texts are reduced to one row; rows that share an id but not the text are kept apart by it.
    """
    found = exact_duplicates(docs, id_col, text_col)
    dropped = settled(found.filter(F.col("group_size") > 1).select(
        F.col(id_col).alias("gone_id"), "keep_id", F.col("text_sha256").alias("gone_sha")).filter(
            F.col("gone_id") != F.col("keep_id")).select("gone_id", "gone_sha").distinct())
    kept = docs.join(dropped, (docs[id_col] == dropped["gone_id"])
                     & (F.sha2(normalised(docs[text_col]), 256) == dropped["gone_sha"]), "left_anti")
    again = settled(docs.groupBy(F.col(id_col).alias("again_id")).count().filter("count > 1").select("again_id"))
    if again.isEmpty():
        return kept
    body = free_name(docs, "body")
    repeated = kept.join(again, kept[id_col] == again["again_id"], "left_semi")
    single = kept.join(again, kept[id_col] == again["again_id"], "left_anti")
    return single.unionByName(repeated.withColumn(body, normalised(F.col(text_col)))
                              .dropDuplicates([id_col, body]).drop(body))

"""Near-duplicate documents by SimHash: 64-bit fingerprints that differ in few bits.

Every run of words votes with its hash on each bit of its document's fingerprint.  Two
fingerprints within three bits differ in at most three of their eight bytes, so they share at
least five bytes in place.  An inverted index finds such pairs.  One byte in place would list
every 256th document under one entry, so an entry stands for four bytes at once.  Fourteen sets
of four positions are enough: any three positions that differ leave one of these sets untouched.
Pairs that meet are counted by the bytes they share, and those that reach five are compared bit
by bit.  Equal fingerprints are collapsed first, so copies never meet.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, functions as F

from tripweave.llm.frames import settled
from tripweave.llm.near_dedup import connected_components
from tripweave.session import cut_lineage

SHINGLE_WORDS = 3
HASH_SEED = 42
MOST_BITS = 3
BYTES = 8
LEAST_SHARED = BYTES - MOST_BITS
#: The four-byte position sets whose numbers cancel out under exclusive or.
ENTRIES = [s for s in combinations(range(BYTES), 4) if s[0] ^ s[1] ^ s[2] ^ s[3] == 0]


def fingerprint(text: str | None, size: int = SHINGLE_WORDS, block: int = 1 << 16) -> int:
    """Bits set in more than half of the hashes of all word runs; 0 without a word."""
    words = (text or "").encode().lower().split()
    runs = zip(*(words[i:] for i in range(size))) if len(words) >= size else [words] * bool(words)
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(run), HASH_SEED) for run in runs), ">u8")
    votes = np.zeros(64, np.int64)
    for i in range(0, len(hashes), block):
        votes += np.unpackbits(hashes[i:i + block].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes)).view(">i8")[0])


def simhash(text: F.Column, size: int = SHINGLE_WORDS) -> F.Column:
    """The fingerprint of a text column, as a signed 64-bit number."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, size) for t in texts], dtype="int64")

    return fingerprints(text)


def _byte(bits: F.Column, position: int) -> F.Column:
    return F.shiftrightunsigned(bits, 8 * position).bitwiseAND(255)


def close_fingerprints(prints: DataFrame) -> DataFrame:
    """All pairs (a, b), a < b, of the distinct numbers in ``prints`` (print) within three bits."""
    entries = F.explode(F.array(*(
        F.struct(F.lit(i).alias("positions"),
                 reduce(lambda key, p: F.shiftleft(key, 8).bitwiseOR(_byte(F.col("print"), p)), s, F.lit(0).cast("long")).alias("key"))
        for i, s in enumerate(ENTRIES))))
    index = prints.select("print", entries.alias("entry")).select(F.col("print").alias("a"), "entry.*")
    differing = F.col("a").bitwiseXOR(F.col("b"))
    shared = reduce(lambda n, p: n + (_byte(differing, p) == 0).cast("int"), range(BYTES), F.lit(0))
    return index.join(index.withColumnRenamed("a", "b"), ["positions", "key"]).filter(
        (F.col("a") < F.col("b")) & (shared >= LEAST_SHARED) & (F.bit_count(differing) <= MOST_BITS)).select("a", "b").distinct()


def simhash_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Per input row: the id, ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents whose fingerprints differ in at most three bits are linked; ``component_id`` is the
    smallest id that links lead to.  Null texts and texts without a word have fingerprint zero and
    are linked like any other.  An id on several rows gives a result for each.  An empty table gives
    an empty result.
    """
    rows = cut_lineage(docs.select(F.col(id_col).alias("id"), simhash(F.col(text_col), shingle_words).alias("print")))
    prints = cut_lineage(rows.groupBy("print").agg(F.min("id").alias("least"), F.count("*").alias("copies")))
    linked = connected_components(cut_lineage(close_fingerprints(prints.select("print")))).withColumnRenamed("node", "print")
    shared = cut_lineage(prints.join(linked, "print", "left").filter("copies > 1 or component is not null")
                         .withColumn("component", F.coalesce("component", "print")))
    least = shared.groupBy("component").agg(F.min("least").alias("component_id"))
    groups = settled(shared.join(least, "component").select("print", "component_id"))
    return rows.join(groups, "print", "left").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.coalesce("component_id", "id").alias("component_id"))

"""Near-duplicate documents: MinHash signatures, banding, verification, connected components.

Every document is the set of its word shingles.  Many universal hash minima form its signature;
documents that agree on a whole band of minima share a bucket.  Equal sets are collapsed first, so
copies cost nothing later.

A bucket may hold a third of all documents, so pairs are never listed within it.  Each member is
compared with the bucket's centre, the text that meets the most others.  This links most of what
belongs together.  Texts left outside their centre's component are then looked up by how they
differ from the centre: two similar texts must share more than half of the differences of either
one, so they also share one of its rarest.  Few texts share a rare difference, however large the
group is, and no link is lost.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window, functions as F

from tripweave.llm.frames import lookup, settled
from tripweave.session import cut_lineage

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
#: A pair of similarity 0.8 shares no bucket with a chance of 7 in a million.
BANDS, BAND_ROWS = 30, 5
SKETCH_BITS = 192
#: Of 192 one-bit minima, two sets with similarity 0.8 agree on 173 on average, with a deviation of 4.
LEAST_EQUAL_BITS = 148
#: Texts that share a row or a column of the grid in which pairs are compared.
CELL_TEXTS = 2_000

_FEATURES = "n_shingles long, set_high long, set_low long, sketch array<long>, bands array<long>"


def shingle_hashes(text: str | None, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of ``size`` lower-cased words; of all words as one run if there are fewer."""
    words = (text or "").encode().lower().split()
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    runs = max(min(1, len(words)), len(words) - size + 1)
    mixed = np.zeros(runs, np.uint64)
    for i in range(min(size, len(words))):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + hashes[i:i + runs]
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return np.unique(mixed ^ (mixed >> np.uint64(32)))


@lru_cache(maxsize=4)
def _hash_family(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Odd multipliers and offsets of ``count`` universal functions from 32 bits to 32 bits."""
    draws = np.random.default_rng(20_240_131).integers(0, 2**32, (2, count, 1), dtype=np.uint32)
    return draws[0] | np.uint32(1), draws[1]


def _minima(hashes: np.ndarray, count: int, block: int = 1024) -> np.ndarray:
    factor, offset = _hash_family(count)
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    least = np.full(count, np.iinfo(np.uint32).max, np.uint32)
    for i in range(0, len(short), block):
        np.minimum(least, (factor * short[i:i + block] + offset).min(axis=1), out=least)
    return least


def _features(text: str | None, size: int) -> tuple:
    hashes = shingle_hashes(text, size)
    if not len(hashes):
        return 0, 0, 0, [], []
    minima = _minima(hashes, max(SKETCH_BITS, BANDS * BAND_ROWS))
    digest = xxhash.xxh3_128_digest(hashes.tobytes())
    high, low = np.frombuffer(digest, np.int64)
    bits = np.packbits((minima[:SKETCH_BITS] * np.uint32(0x9E3779B1) >> 31).astype(np.uint8)).view(np.int64)
    rows = minima[:BANDS * BAND_ROWS].reshape(BANDS, BAND_ROWS)
    bands = [xxhash.xxh64_intdigest(row.tobytes(), seed=i) - 2**63 for i, row in enumerate(rows)]
    return len(hashes), int(high), int(low), bits.tolist(), bands


def shingle_features(text: F.Column, size: int) -> F.Column:
    """Struct column: set size, 128-bit key of the set, one-bit minima, and a bucket for each band."""

    @F.pandas_udf(_FEATURES)
    def features(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_features(t, size) for t in texts],
                            columns=["n_shingles", "set_high", "set_low", "sketch", "bands"])

    return features(text)


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); the component is its smallest node.

    Alternates large-star steps (each node's larger neighbours move to its smallest neighbour)
    and small-star steps (its smaller ones do) until the edges stay as they are.
    """
    def stored(pairs: DataFrame) -> tuple[DataFrame, tuple]:
        edges = cut_lineage(pairs.filter("u != v").distinct())
        return edges, tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())

    edges, state = stored(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")))
    before = None
    while state != before:
        before = state
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = lookup(both.groupBy("u").agg(F.least(F.min("v"), "u").alias("m")), 2 * state[0])
        large = both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).filter("u != v")
        least = lookup(large.groupBy("u").agg(F.min("v").alias("m")), state[0])
        edges, state = stored(large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
            least.withColumnRenamed("m", "v")))
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)


def _shared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which members of the sorted set ``a`` the sorted set ``b`` holds, too."""
    return b[np.searchsorted(b, a).clip(max=len(b) - 1)] == a


def _compared(pairs: DataFrame, sets: DataFrame, with_differences: bool = False) -> DataFrame:
    """The ``pairs`` (a, b) with ``linked``: whether their full shingle sets are similar.

    Documents are dealt to the rows and columns of a grid, and each pair is compared in its cell.
    A set goes once to each cell that needs it, however many partners it has there.
    ``with_differences`` adds the shingles that only one of the two holds, and how many of the
    rarest of them to look up: a text that is similar to ``a`` but not to ``b`` holds one of these.
    """
    pairs = cut_lineage(pairs.select("a", "b"))
    wanted = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct().count()
    sides = 1 + wanted // CELL_TEXTS
    cells = pairs.select(F.pmod(F.xxhash64("a"), F.lit(sides)).alias("x"), F.pmod(F.xxhash64("b"), F.lit(sides)).alias("y"), "a", "b")
    needs = lookup(cells.select("x", "y", F.col("a").alias("id")).union(cells.select("x", "y", "b")).distinct(),
                   2 * pairs.count())
    bodies = sets.join(needs, "id").select(F.col("x").alias("cell_x"), F.col("y").alias("cell_y"), "id", "shingles")

    def compare(cell: pd.DataFrame, bodies: pd.DataFrame) -> pd.DataFrame:
        held = {i: np.frombuffer(s, np.uint64) for i, s in zip(bodies["id"], bodies["shingles"])}
        rows = []
        for i, j in zip(cell["a"], cell["b"]):
            a, b = held[i], held[j]
            common = _shared(a, b)
            n = int(common.sum())
            row = [i, j, 100 * n >= SIMILAR_PERCENT * (len(a) + len(b) - n)]
            if with_differences:
                apart = np.concatenate([a[~common], b[~_shared(b, a)]])
                # with similarity 0.8, two sets differ in at most a ninth of their joint sizes
                least_common = (9 * len(apart) + len(b) - len(a)) // 18 + 1
                row += [apart.view(np.int64), len(apart) - least_common + 1]
            rows.append(row)
        return pd.DataFrame(rows, columns=names)

    names = ["a", "b", "linked", *(["differences", "rarest"] if with_differences else [])]
    kind = pairs.schema["a"].dataType.simpleString()
    schema = f"a {kind}, b {kind}, linked boolean" + ", differences array<long>, rarest long" * with_differences
    return cells.groupBy("x", "y").cogroup(bodies.groupBy("cell_x", "cell_y")).applyInPandas(compare, schema)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Per input row: the id, ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked if they share at least 80 % of their joint shingles;
    ``component_id`` is the smallest id that links lead to, and the document with that id is
    kept.  Null texts and texts without a word are linked with nothing.  Rows that repeat an id
    give one result each; for links, one of their texts stands for the id.  An empty table gives
    an empty result.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = texts.select("id", shingle_features(F.col("text"), shingle_words).alias("f"))
    rows = cut_lineage(found.select("id", "f.*"))

    key = ["n_shingles", "set_high", "set_low"]
    classes = settled(rows.filter("n_shingles > 0").groupBy(*key).agg(F.min("id").alias("rep"), F.count("*").alias("copies")))
    shared = classes.filter("copies > 1").select(*key, "rep")
    slim = rows.select("id", *key)
    members = slim.join(shared, key, "left").select("id", "n_shingles", F.coalesce("rep", "id").alias("rep"))

    sketches = rows.filter("n_shingles > 0").join(shared, key, "left").filter("rep is null or rep = id")
    banded = sketches.select("id", "n_shingles", "sketch", F.explode("bands").alias("bucket"))
    crowded = settled(banded.groupBy("bucket").agg(F.count("*").alias("texts")).filter("texts > 1"))
    meets = F.sum("texts").over(Window.partitionBy("id"))
    buckets = cut_lineage(banded.join(crowded, "bucket").withColumn("meets", meets))

    met = settled(buckets.select("id").distinct())
    sets = cut_lineage(texts.join(met, "id", "left_semi").select("id", _shingle_set(F.col("text"), shingle_words).alias("shingles")))
    components = _linked_components(buckets, sets).withColumnRenamed("id", "rep")
    return members.join(components, "rep", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "rep").alias("component_id"),
        (F.col("id") == F.coalesce("component", "rep")).alias("kept"))


def _shingle_set(text: F.Column, size: int) -> F.Column:
    @F.pandas_udf("binary")
    def hashes(texts: pd.Series) -> pd.Series:
        return pd.Series([shingle_hashes(t, size).tobytes() for t in texts], dtype=object)

    return hashes(text)


def _components_of(links: DataFrame) -> DataFrame:
    return lookup(cut_lineage(connected_components(links).withColumnRenamed("node", "id")), 2 * links.count())


def _linked_components(buckets: DataFrame, sets: DataFrame) -> DataFrame:
    """(id, component) of all documents that some similar text leads to others.

    ``buckets`` has a row for each text and bucket (id, n_shingles, sketch, bucket, meets), ``sets``
    the shingles of each text.
    """
    links = cut_lineage(_compared(_centre_pairs(buckets), sets).filter("linked").select("a", "b"))
    more = _links_outside(buckets.join(_components_of(links), "id", "left").withColumn("component", F.coalesce("component", "id")), sets)
    return _components_of(links.unionByName(more))


def _first(*columns: str) -> F.Column:
    """Of a group's texts, the one that meets the most others (of these, the smallest id)."""
    return F.min(F.struct((-F.col("meets")).alias("order"), F.col("id").alias("b"), *columns))


def _alike_in_size(n: str, n_b: str) -> F.Column:
    return 100 * F.least(n, n_b) >= SIMILAR_PERCENT * F.greatest(n, n_b)


def _centre_pairs(buckets: DataFrame) -> DataFrame:
    """Every text with the centres of its buckets, unless their sketches already tell them apart."""
    centres = lookup(buckets.groupBy("bucket").agg(_first(
        F.col("n_shingles").alias("n_b"), F.col("sketch").alias("sketch_b")).alias("c")).select("bucket", "c.*"),
        buckets.count(), broadcast_rows=500_000)
    equal_bits = SKETCH_BITS - sum(
        (F.bit_count(F.col("sketch")[i].bitwiseXOR(F.col("sketch_b")[i])) for i in range(SKETCH_BITS // 64)), F.lit(0))
    return buckets.join(centres, "bucket").filter(
        (F.col("id") != F.col("b")) & _alike_in_size("n_shingles", "n_b") & (equal_bits >= LEAST_EQUAL_BITS)).select(
        F.col("id").alias("a"), "b").distinct()


def _links_outside(buckets: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (a, b) between texts that share a bucket but are not yet in one ``component``.

    All buckets whose centres lie in one component take its centre in place of their own, so a text
    is compared with few centres.
    """
    centres = buckets.groupBy("bucket").agg(
        _first("component").alias("c"), F.min("component").alias("low"), F.max("component").alias("high"),
        F.count("*").alias("texts")).filter("low != high and texts > 2").select("bucket", F.col("c.component").alias("of"))
    heads = buckets.groupBy(F.col("component").alias("of")).agg(_first().alias("c")).select("of", F.col("c.b").alias("b"))
    centres = settled(centres.join(heads, "of"), broadcast_rows=500_000)
    around = cut_lineage(buckets.join(centres, "bucket").filter("id != b").select(
        F.col("id").alias("a"), "b", "n_shingles", "component", (F.col("component") != F.col("of")).alias("outside")).distinct())
    compared = cut_lineage(_compared(around, sets, with_differences=True).join(around, ["a", "b"]))

    entries = compared.select("a", "b", "n_shingles", "component", F.expr("outside and not linked").alias("outside"), "rarest",
                              F.explode("differences").alias("shingle"))
    held = entries.groupBy("b", "shingle").agg(
        F.count("*").alias("texts"), (F.max("outside") & (F.min("component") != F.max("component"))).alias("joins"))
    nth = F.row_number().over(Window.partitionBy("a", "b").orderBy("texts", "shingle"))
    ranked = cut_lineage(entries.join(held, ["b", "shingle"]).withColumn("nth", nth).filter("joins and (outside or nth <= rarest)"))
    strays = ranked.filter("outside").select("b", "shingle", F.col("a").alias("stray"), F.col("n_shingles").alias("n_b"),
                                             F.col("component").alias("of"))
    pairs = ranked.filter("nth <= rarest").join(strays, ["b", "shingle"]).filter(
        (F.col("component") != F.col("of")) & _alike_in_size("n_shingles", "n_b")).select(
        F.least("a", "stray").alias("a"), F.greatest("a", "stray").alias("b")).distinct()
    return cut_lineage(_compared(pairs, sets).filter("linked").select("a", "b").unionByName(
        compared.filter("linked and outside").select("a", "b")))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The documents with one of each group of near-duplicates; columns unchanged.

    Only ids of dropped documents travel to the documents, and their texts are not shuffled
    while the ids fit a checked broadcast.
    """
    dropped = settled(near_duplicates(docs, id_col, text_col, shingle_words)
                      .filter(~F.col("kept")).select(F.col(id_col).alias("gone_id")).distinct())
    return docs.join(dropped, docs[id_col] == dropped["gone_id"], "left_anti")

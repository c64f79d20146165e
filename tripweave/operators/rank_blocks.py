"""PageRank until convergence for graphs whose vertices are too many to broadcast.

A run takes dozens of rounds over the same edges.  Joining the edges to the
ranks row by row would shuffle and sort every edge again in each round.  Here
vertices are dealt into blocks once and numbered inside them, and edges are
packed by the blocks of both ends.  A round then moves one array of ranks for
each block, and for each pair of blocks the sums that one sends to the other.
Edges out of one block are split among several tasks where a hub has many.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripweave.session import cut_lineage

BLOCK_VERTICES = 200_000
TASK_EDGES = 2_000_000

_STATE = "block int, rank binary, share binary, change double"


def _placed(vertices: DataFrame, blocks: int) -> DataFrame:
    """``(id, block, place)``: every vertex's block, and its number from 0 inside the block."""
    def number(block: pa.Table) -> pa.Table:
        return block.append_column("place", pa.array(np.arange(len(block)), pa.int32()))

    dealt = vertices.select("id", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"))
    return cut_lineage(dealt.groupBy("block").applyInArrow(number, f"id {vertices.schema['id'].dataType.simpleString()}, block int, place int"))


def _packed_edges(pairs: DataFrame, placed: DataFrame, task_edges: int) -> DataFrame:
    """``(block, part, target, ends)``: edges by the blocks of both ends, each as two places in one number."""
    starts = placed.select(F.col("id").alias("src"), "block", F.col("place").alias("from"))
    ends = placed.select(F.col("id").alias("dst"), F.col("block").alias("target"), F.col("place").alias("to"))
    halfway = cut_lineage(pairs.join(starts, "src").select("dst", "block", "from"))
    packed = (halfway.join(ends, "dst").groupBy("block", "target")
              .agg(F.collect_list(F.shiftleft(F.col("from").cast("long"), 32) + F.col("to")).alias("ends")))
    packed = cut_lineage(packed)
    # one row for each block
    parts = packed.groupBy("block").agg(F.ceil(F.sum(F.size("ends")) / task_edges).cast("int").alias("parts"))
    return cut_lineage(packed.join(F.broadcast(parts), "block")
                       .select("block", F.pmod("target", "parts").alias("part"), "parts", "target", "ends"))


def _first_state(placed: DataFrame, pairs: DataFrame) -> DataFrame:
    """For each block its ranks, all 1, and what share of its rank each vertex sends along an edge."""
    def pack(block: pa.Table) -> pa.Table:
        share = np.zeros(len(block))
        share[block["place"].to_numpy()] = block["share"].to_numpy()
        return pa.table({"block": block["block"][:1], "rank": [np.ones(len(share)).tobytes()], "share": [share.tobytes()],
                         "change": pa.array([None], pa.float64())})

    shares = pairs.groupBy(F.col("src").alias("id")).agg((F.lit(1.0) / F.count(F.lit(1))).alias("share"))
    rows = placed.join(shares, "id", "left").select("block", "place", F.coalesce("share", F.lit(0.0)).alias("share"))
    return cut_lineage(rows.groupBy("block").applyInArrow(pack, _STATE))


def _round(state: DataFrame, edges: DataFrame, parts: DataFrame, reset: float) -> DataFrame:
    def send(edges: pa.Table, state: pa.Table) -> pa.Table:
        """What one block's vertices send to each other block, summed for each vertex there."""
        found: dict[str, list] = {"block": [], "places": [], "sums": []}
        if len(edges):
            sent = np.frombuffer(state["rank"][0].as_py()) * np.frombuffer(state["share"][0].as_py())
            for target, ends in zip(edges["target"].to_pylist(), edges["ends"]):
                both = ends.values.to_numpy()
                sums = np.bincount(both & 0xFFFFFFFF, sent[both >> 32])
                places = np.flatnonzero(sums)
                found["block"].append(target)
                found["places"].append(places.astype(np.int32).tobytes())
                found["sums"].append(sums[places].tobytes())
        return pa.table(found, schema=pa.schema([("block", pa.int32()), ("places", pa.binary()), ("sums", pa.binary())]))

    def receive(sent: pa.Table, old: pa.Table) -> pa.Table:
        before = np.frombuffer(old["rank"][0].as_py())
        inflow = np.zeros(len(before))
        for places, sums in zip(sent["places"], sent["sums"]):
            inflow[np.frombuffer(places.as_py(), np.int32)] += np.frombuffer(sums.as_py())
        rank = reset + (1.0 - reset) * inflow
        return pa.table({"block": old["block"], "rank": [rank.tobytes()], "share": old["share"],
                         "change": [float(np.max(np.abs(rank - before) / rank))]})

    senders = state.join(F.broadcast(parts), "block").select("block", F.col("part").alias("slice"), "rank", "share")
    sent = (edges.groupBy("block", "part").cogroup(senders.groupBy("block", "slice"))
            .applyInArrow(send, "block int, places binary, sums binary"))
    return cut_lineage(sent.groupBy("block").cogroup(state.groupBy("block")).applyInArrow(receive, _STATE))


def settled_ranks(vertices: DataFrame, pairs: DataFrame, n: int, tol: float, reset: float, max_iter: int,
                  block_vertices: int = BLOCK_VERTICES, task_edges: int = TASK_EDGES) -> DataFrame | None:
    """``(id, rank)`` once no rank moves by ``tol`` (relative) in a round, or None if ``max_iter`` rounds do not get there.

    ``vertices`` has the ``n`` different ids, ``pairs`` the different edges ``(src, dst)`` between them.
    """
    placed = _placed(vertices, math.ceil(n / block_vertices))
    edges = _packed_edges(pairs, placed, task_edges)
    parts = cut_lineage(edges.select("block", "part").distinct())
    state = _first_state(placed, pairs)
    for _ in range(max_iter):
        state = _round(state, edges, parts, reset)
        if state.agg(F.max("change")).first()[0] < tol:
            break
    else:
        return None

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, rank in zip(batch["block"].to_pylist(), batch["rank"]):
                ranks = np.frombuffer(rank.as_py())
                yield pa.RecordBatch.from_pydict({"block": np.full(len(ranks), block, np.int32),
                                                  "place": np.arange(len(ranks), dtype=np.int32), "rank": ranks})

    ranks = state.select("block", "rank").mapInArrow(unpack, "block int, place int, rank double")
    return placed.join(ranks, ["block", "place"]).select("id", "rank")

"""Prefix trie of conversations: which openings are shared, by how many, and what storing them once saves.

A conversation's path is the list of its turns' digests.  Paths are sorted and dealt to shards by
range, so all conversations below a node lie together.  Where two neighbouring shards meet, their
last and first path (the splitters) share some nodes.  These nodes are the skeleton: every shard is
told how deep it shares its first and its last path, and gives only its part of those nodes.  Each
figure is a sum or a minimum, so the parts are combined by one small aggregation.  All other nodes
lie in one shard, which finishes them while it reads its sorted paths once.
"""

from __future__ import annotations

from hashlib import md5, sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from tripweave.llm.frames import arrow_batches, arrow_rows, joined_sha256, settled
from tripweave.session import cut_lineage

DIGEST = 32
NO_ENDS = sha256().hexdigest()
#: Ids of conversations that end at a skeleton node travel in strings of so many.
ENDS_PER_PART = 10_000

_ROWS = pa.schema([("node", pa.string()), ("above", pa.string()), ("depth", pa.int64()), ("low", pa.int64()),
                   ("parent_low", pa.int64()), ("n", pa.int64()), ("children", pa.int64()), ("leaves", pa.int64()),
                   ("saved", pa.int64()), ("ends", pa.string()), ("part", pa.int64())])
_SPARK_ROWS = ", ".join(f"{f.name} {'string' if f.type == pa.string() else 'long'}" for f in _ROWS)


class _Node:
    """One open node on the path that is being read."""

    __slots__ = ("size", "opened_first", "low", "n", "children", "leaves", "saved", "ends", "waiting")

    def __init__(self, size: int, opened_first: bool):
        self.size, self.opened_first = size, opened_first
        self.low = None
        self.n = self.children = self.leaves = self.saved = 0
        self.ends: list[int] = []
        self.waiting: list[list] = []


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, path, sizes): digests of the turns in order, joined, and the bytes of their texts."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turn = F.struct("turn", role.alias("role"), F.md5(F.concat(F.octet_length(role), F.lit(":"), role, text)).alias("digest"),
                    F.octet_length(text).cast("long").alias("size"))
    rows = turns.select("conv_id", turn.alias("t"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    ordered = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    return ordered.select("conv_id", F.array_join("t.digest", "").alias("path"), F.col("t.size").alias("sizes"))


def _shared_depths(shards: DataFrame) -> dict[int, tuple[int, int]]:
    """Per shard: how many turns its first path shares with the shard before, and its last with the next.

    -1 where there is no such shard.  Two numbers for each partition reach the driver.
    """
    ends = shards.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    before = F.lag("last").over(Window.orderBy("shard"))
    length = (F.least(F.length("first"), F.length("before")) / DIGEST).cast("int")
    equal = F.transform(F.sequence(F.lit(0), length), lambda i: (i < length) & (
        F.substring("first", i * DIGEST + 1, F.lit(DIGEST)) == F.substring("before", i * DIGEST + 1, F.lit(DIGEST))))
    met = ends.select("shard", "first", before.alias("before")).select(
        "shard", F.when(F.col("before").isNull(), -1).otherwise(F.array_position(equal, False) - 1).alias("left"))
    rows = sorted(met.collect())
    after = [r["left"] for r in rows[1:]] + [-1]
    return {r["shard"]: (r["left"], right) for r, right in zip(rows, after)}


def _shard_nodes(rows, depths: dict[int, tuple[int, int]]):
    """Finished nodes of one sorted shard, and its parts of skeleton nodes."""
    open_nodes: list[_Node] = []
    path, out = "", []

    def name(depth: int) -> str | None:
        return md5(path[:DIGEST * depth].encode()).hexdigest() if depth >= 0 else None

    def close(last: bool) -> None:
        depth, node = len(open_nodes) - 1, open_nodes.pop()
        goes_on = last and depth <= right
        skeleton = goes_on or node.opened_first and depth <= left
        node.n += len(node.ends)
        node.low = min([node.low, *node.ends[:1]], key=lambda i: (i is None, i))
        node.saved += node.n * node.size
        if not goes_on:  # the shard in which a node ends settles what is counted once
            node.leaves += not node.children
            node.saved -= node.size
        for row in node.waiting:
            row[4] = node.low
            if skeleton:
                row[1] = name(depth)
        out.extend(node.waiting)
        if skeleton:
            out.append([name(depth), name(depth - 1), depth, node.low, None, node.n, node.children, node.leaves,
                        node.saved, None, None])
            for i in range(0, len(node.ends), ENDS_PER_PART):
                out.append([name(depth), *[None] * 8, ",".join(map(str, node.ends[i:i + ENDS_PER_PART])), i])
        else:
            ends = sha256(",".join(map(str, node.ends)).encode()).hexdigest() if node.ends else NO_ENDS
            row = [None, None, depth, node.low, None, node.n, node.children, node.leaves, node.saved, ends, None]
            (open_nodes[-1].waiting if open_nodes else out).append(row)
        if open_nodes:
            above = open_nodes[-1]
            above.n += node.n
            above.low = min(above.low, node.low, key=lambda i: (i is None, i))
            above.leaves += node.leaves
            above.saved += node.saved
            above.children += not goes_on

    for shard, conv_id, new_path, sizes in rows:
        if not open_nodes:
            left, right = depths[shard]
            open_nodes.append(_Node(0, True))
            first = True
        common = 0
        while (common < min(len(open_nodes) - 1, len(sizes))
               and path.startswith(new_path[DIGEST * common:DIGEST * (common + 1)], DIGEST * common)):
            common += 1
        while len(open_nodes) > common + 1:
            close(last=False)
        open_nodes.extend(_Node(size, first) for size in sizes[common:])
        open_nodes[-1].ends.append(conv_id)
        path, first = new_path, False
        yield from out
        out.clear()
    while open_nodes:
        close(last=True)
    yield from out


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, shards: int | None = None) -> DataFrame:
    """One row per distinct opening (the first ``depth`` turns) of the conversations.

    ``turns`` has conv_id, turn, role and text; turns are ordered by ``turn``, null first, then by
    role and digest.  Null roles and texts count as empty.  ``conversations`` (conv_id) may name
    conversations that have no turn; they end at the root, which has depth 0.  Repeated rows are
    turns of their own.  Without conversations the result is empty.

    Columns: ``conv_id``, the smallest conversation that starts so; ``depth``; ``parent_conv_id``,
    that of the node above; ``n_convs``; ``n_children``; ``n_leaves`` below; ``saved_tokens``, the
    bytes of text that conversations below need not store again; ``ends_sha256``, a digest of the
    ids, in order, of the conversations that end here.  A task holds one conversation's digests
    and the nodes of one shard's open subtree, never texts.
    """
    paths = conversation_paths(turns, conversations)
    order = ("path", "conv_id")
    dealt = paths.repartitionByRange(shards, *order) if shards else paths.repartitionByRange(*order)
    sorted_paths = cut_lineage(dealt.sortWithinPartitions(*order).select(
        F.spark_partition_id().alias("shard"), "conv_id", "path", "sizes"))
    depths = _shared_depths(sorted_paths)
    rows = cut_lineage(sorted_paths.mapInArrow(
        lambda batches: arrow_batches(_shard_nodes(arrow_rows(batches), depths), _ROWS), _SPARK_ROWS))

    figures = ["n", "children", "leaves", "saved"]
    skeleton = rows.filter("node is not null and depth is not null").groupBy("node", "above", "depth").agg(
        F.min("low").alias("low"), *(F.sum(c).alias(c) for c in figures))
    parts = rows.filter("part is not null").select("node", "ends", F.substring_index("ends", ",", 1).cast("long").alias("from"))
    ends = joined_sha256(parts.repartition("node").sortWithinPartitions("node", "from").select("node", "ends"), ",")
    skeleton = settled(skeleton.join(ends, "node", "left").withColumn("ends", F.coalesce("sha256", F.lit(NO_ENDS))))
    lows = skeleton.select(F.col("node").alias("above"), F.col("low").alias("skeleton_low"))

    finished = rows.filter("node is null")
    columns = ["above", "depth", "low", "parent_low", *figures, "ends"]
    nodes = finished.select(*columns).unionByName(skeleton.withColumn("parent_low", F.lit(None).cast("long")).select(*columns))
    return nodes.join(lows, "above", "left").select(
        F.col("low").alias("conv_id"), "depth", F.coalesce("skeleton_low", "parent_low").alias("parent_conv_id"),
        F.col("n").alias("n_convs"), F.col("children").alias("n_children"), F.col("leaves").alias("n_leaves"),
        F.col("saved").alias("saved_tokens"), F.col("ends").alias("ends_sha256"))

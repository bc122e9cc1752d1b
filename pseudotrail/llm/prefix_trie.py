"""Prefix trie of conversations: which conversations start alike, and what storing the shared starts once saves.

A node is a distinct sequence of first turns. Its identity is a 128-bit digest chained along the turns, so
conversations are streamed in order and never held whole. Totals of subtrees are found by time-forward
processing: nodes are sorted in reverse level order, and each sends its totals to its parent through a
priority queue, which hands them out when the parent's turn comes.

Nodes that many conversations share form the top of the trie, few in number. Every subtree below it is a
shard of a bounded number of conversations; a task goes through its shards one by one, so its
queue never holds more than that many entries, while Spark's sort spills as needed. The totals of the
shards' roots are then summed by parent and sent up through the top in the same way.

Defined cases: a null role or text is empty; rows with a null position hold no turn, but make their
conversation known, so one without turns counts at the root; equal positions are ordered by role and text;
rows with a null conversation id are left out; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pseudotrail.session import cut_lineage

#: Conversations of a shard at most, and the most nodes of the top: in a large corpus, shards grow instead.
SHARD_CONVERSATIONS, TOP_NODES = 500, 200_000

ROOT = bytes(16)

_STEPS = pa.schema([("conv_id", pa.int64()), ("depth", pa.int64()), ("node", pa.binary()), ("parent", pa.binary()),
                    ("n_bytes", pa.int64()), ("member", pa.int64()), ("ends", pa.bool_())])


def _steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes that each conversation passes, from turns in order."""
    conversation, node, depth = None, ROOT, 0
    for batch in batches:
        steps = []
        for conv_id, is_turn, role, text, last in zip(*(column.to_pylist() for column in batch.columns)):
            if conv_id != conversation:
                conversation, node, depth = conv_id, ROOT, 0
                steps.append((conv_id, 0, ROOT, None, 0, 1, False))
            if is_turn:
                parent, role, text = node, role.encode(), text.encode()
                node = hashlib.blake2b(b"%b%d %b%b" % (parent, len(role), role, text), digest_size=16).digest()
                depth += 1
                steps.append((conv_id, depth, node, parent, len(text), 1, last))
            elif last and not depth:
                steps.append((conv_id, 0, ROOT, None, 0, 0, True))
        yield pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*steps), _STEPS.types)]
                              if steps else [pa.array([], kind) for kind in _STEPS.types], schema=_STEPS)


def _name_shards(top: set[bytes]):
    """Add to each step the root of its shard: the conversation's first node below the top."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation = shard = None
        for batch in batches:
            shards = []
            for conv_id, node in zip(batch["conv_id"].to_pylist(), batch["node"].to_pylist()):
                if conv_id != conversation:
                    conversation, shard = conv_id, None
                if shard is None and node not in top:
                    shard = node
                shards.append(shard)
            yield batch.append_column("shard", pa.array(shards, pa.binary()))

    return run


def _send_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Totals of each node's subtree, for nodes in reverse level order by shard.

    ``children``, ``leaves`` and ``saved`` hold what a node has received from other shards.
    """
    queue: list[tuple[int, bytes, int, int]] = []
    for batch in batches:
        totals = []
        names = ("depth", "node", "parent", "shard", "own", "children", "leaves", "saved")
        for depth, node, parent, shard, own, children, leaves, saved in zip(*(batch[name].to_pylist() for name in names)):
            while queue and queue[0][:2] == (-depth, node):
                _, _, more_leaves, more_saved = heappop(queue)
                children, leaves, saved = children + 1, leaves + more_leaves, saved + more_saved
            leaves, saved = leaves if children else 1, saved + own
            totals.append((node, children, leaves, saved))
            if parent is not None and node != shard:
                heappush(queue, (1 - depth, parent, leaves, saved))
        columns = zip(*totals) if totals else ([],) * 4
        yield pa.record_batch([pa.array(column, kind) for column, kind in zip(columns, (pa.binary(), *[pa.int64()] * 3))],
                              ["node", "n_children", "n_leaves", "saved"])


def _digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the conversation ids that end at each node, from rows in order."""
    current, digest = None, None
    for batch in batches:
        done = []
        for node, conv_id in zip(batch["node"].to_pylist(), batch["conv_id"].to_pylist()):
            if node == current:
                digest.update(b",%d" % conv_id)
            else:
                if current is not None:
                    done.append((current, digest.hexdigest()))
                current, digest = node, hashlib.sha256(b"%d" % conv_id)
        yield _digests(done)
    yield _digests([(current, digest.hexdigest())] if current is not None else [])


def _digests(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.record_batch([pa.array([node for node, _ in rows], pa.binary()), pa.array([text for _, text in rows], pa.string())],
                           ["node", "ends_sha256"])


def build(turns: DataFrame, conversation: str = "conv_id", position: str = "turn", role: str = "role",
          text: str = "text") -> DataFrame:
    """One row for each node of the trie.

    ``conv_id``: smallest conversation that passes it; ``depth``; ``parent_conv_id``; ``n_convs`` that pass it;
    ``n_children``; ``n_leaves`` of its subtree; ``saved_tokens``: UTF-8 bytes saved in its subtree by storing
    each node's last text once; ``ends_sha256``: digest of the conversations that end here, joined by commas.
    """
    order = Window.partitionBy("conv_id").orderBy("position", "role", "text")
    rows = turns.select(turns[conversation].cast("long").alias("conv_id"), turns[position].alias("position"),
                        F.coalesce(turns[role], F.lit("")).alias("role"), F.coalesce(turns[text], F.lit("")).alias("text"))
    rows = (rows.where("conv_id IS NOT NULL").withColumn("last", F.lead(F.lit(1)).over(order).isNull())
            .sortWithinPartitions("conv_id", "position", "role", "text"))
    steps = cut_lineage(rows.select("conv_id", F.col("position").isNotNull().alias("is_turn"), "role", "text", "last").mapInArrow(
        _steps, "conv_id long, depth long, node binary, parent binary, n_bytes long, member long, ends boolean"))

    most = max(SHARD_CONVERSATIONS, steps.count() // TOP_NODES)
    shared = steps.groupBy("node").agg(F.sum("member").alias("n")).where(F.col("n") > most)
    top = {ROOT} | {bytes(row.node) for row in shared.select("node").collect()}
    sharded = steps.repartition("conv_id").sortWithinPartitions("conv_id", "depth").mapInArrow(
        _name_shards(top), "conv_id long, depth long, node binary, parent binary, n_bytes long, member long, ends boolean, shard binary")
    nodes = cut_lineage(sharded.groupBy("node").agg(
        F.max("depth").alias("depth"), F.max("parent").alias("parent"), F.max("shard").alias("shard"),
        F.min("conv_id").alias("conv_id"), F.sum("member").alias("n_convs"), F.max("n_bytes").alias("n_bytes"))
        .withColumn("own", (F.col("n_convs") - 1) * F.col("n_bytes")))

    totals = "node binary, n_children long, n_leaves long, saved long"
    nothing = [F.lit(0).cast("long").alias(name) for name in ("children", "leaves", "saved")]
    within = cut_lineage(nodes.where("shard IS NOT NULL").select("*", *nothing).repartition("shard")
                         .sortWithinPartitions("shard", F.desc("depth"), "node").mapInArrow(_send_up, totals))
    received = (within.join(nodes.where("node = shard").select("node", "parent"), "node").groupBy("parent").agg(
        F.count("*").alias("children"), F.sum("n_leaves").alias("leaves"), F.sum("saved").alias("saved"))
        .withColumnRenamed("parent", "node"))
    received = nodes.where("shard IS NULL").join(received, "node", "left").fillna(0, ["children", "leaves", "saved"])
    above = received.coalesce(1).sortWithinPartitions(F.desc("depth"), "node").mapInArrow(_send_up, totals)

    # Parents in the top may have any number of children, and are few enough to be sent to every task.
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), F.col("shard").isNull().alias("top"))
    below_top = F.col("shard").isNull() | (F.col("node") == F.col("shard"))
    placed = (nodes.where(below_top).join(F.broadcast(parents.where("top")), "parent", "left")
              .unionByName(nodes.where(~below_top).join(parents.where("NOT top"), "parent", "left")))
    ends = (steps.where("ends").select("node", "conv_id").repartition("node").sortWithinPartitions("node", "conv_id")
            .mapInArrow(_digest_ends, "node binary, ends_sha256 string"))
    return placed.join(within.unionByName(above), "node").join(ends, "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))

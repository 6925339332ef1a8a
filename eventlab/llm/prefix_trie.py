"""A trie of conversation prefixes: which openings conversations share, and how
many tokens a model saves by reading each shared opening once.

Conversations are sorted by the digests of their turns and cut into shards of
neighbours.  Each shard packs its turns into a double-array trie: the child of
node ``s`` for turn ``c`` is node ``base[s] + c``, and ``check`` names its parent.
Only nodes on the border of two shards can lie in both; their partial numbers are
merged at the end.  Texts never move, only digests of 16 bytes per turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlab.llm.tables import written

#: Turns of distinct conversations in one shard, about.
SHARD_TURNS = 200_000
#: Bytes of a turn's digest.
KEY = 16
#: Places tried at once for the children of a node.
TRIES = 4096

_NODES = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
    "saved_tokens long, ends_sha256 string, node binary, parent binary"
)


def digest_turns(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id`` and its ``turns`` in order.

    ``turns`` of the input has ``conv_id``, ``turn``, ``role`` and ``text``, one
    row per turn.  A turn becomes ``key``, a digest of role and text, and
    ``words``, the number of words of its text.  A NULL turn number comes first,
    equal numbers go by digest, and a NULL role or text is an empty one.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    both = F.concat(F.length(role).cast("string"), F.lit(":"), role, text)
    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn",
        F.unhex(F.substring(F.sha2(both, 256), 1, 2 * KEY)).alias("key"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("words"),
    )
    ordered = F.sort_array(F.collect_list(F.struct("turn", "key", "words")))
    found = rows.groupBy("conv_id").agg(ordered.alias("turns"))
    return found.select("conv_id", F.transform("turns", lambda t: F.struct(t["key"].alias("key"), t["words"].alias("words"))).alias("turns"))


# ------------------------------------------------------------ double arrays

def pack(turns: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The arrays ``base`` and ``check`` of a trie; node 0 is its root.

    Sequence i is ``turns[starts[i]:starts[i] + lengths[i]]``, dense numbers from
    0.  Sequences with a common prefix lie next to each other.
    """
    width = int(turns.max(initial=0)) + 1
    base, check = np.zeros(width + 1, np.int64), np.full(width + 1, -1, np.int64)
    check[0] = 0
    cursor = 1  # nodes with several children look for room from here on
    at, depth = np.zeros(len(starts), np.int64), 0
    live = np.flatnonzero(lengths > 0)
    while len(live):
        parent, turn = at[live], turns[starts[live] + depth]
        new = np.ones(len(live), bool)
        new[1:] = (parent[1:] != parent[:-1]) | (turn[1:] != turn[:-1])
        parents, first, n_children = np.unique(parent[new], return_index=True, return_counts=True)
        children = turn[new]
        for i in np.flatnonzero(n_children > 1):
            own = children[first[i]:first[i] + n_children[i]]
            low, span = int(own.min()), int(own.max() - own.min()) + 1
            while True:
                if len(check) < cursor + span + TRIES:
                    more = len(check) + span + TRIES
                    base, check = np.append(base, np.zeros(more, np.int64)), np.append(check, np.full(more, -1, np.int64))
                room = cursor + np.flatnonzero(check[cursor:cursor + max(1, TRIES // len(own))] < 0)
                fits = np.flatnonzero((check[(room - low)[:, None] + own] < 0).all(axis=1))
                if len(fits):
                    break
                cursor += max(1, TRIES // len(own))
            base[parents[i]] = room[fits[0]] - low
            check[base[parents[i]] + own] = parents[i]
        alone = np.flatnonzero(n_children == 1)
        free = np.flatnonzero(check < 0)
        if len(free) < len(alone):
            base, check = np.append(base, np.zeros(len(alone), np.int64)), np.append(check, np.full(len(alone), -1, np.int64))
            free = np.flatnonzero(check < 0)
        free = free[:len(alone)]
        base[parents[alone]], check[free] = free - children[first[alone]], parents[alone]
        at[live] = base[parent] + turn
        depth += 1
        live = live[lengths[live] > depth]
    return base, check


def walk(base: np.ndarray, check: np.ndarray, turns: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The nodes that each sequence visits from the root on: ``lengths[i] + 1``
    for sequence i, one sequence after the other; -1 beyond the trie."""
    places = starts + np.arange(len(starts))
    nodes = np.full(int(lengths.sum()) + len(lengths), -1, np.int64)
    nodes[places] = 0
    live, depth = np.flatnonzero(lengths > 0), 0
    while len(live):
        parent = nodes[places[live] + depth]
        child = base[parent] + turns[starts[live] + depth]
        known = (child > 0) & (child < len(check))
        known[known] = check[child[known]] == parent[known]
        depth += 1
        live = live[known]
        nodes[places[live] + depth] = child[known]
        live = live[lengths[live] > depth]
    return nodes


def _shard_nodes(shard: pa.Table) -> pa.Table:
    """The nodes of one shard with what its own conversations add to them.

    Rows with ``n_convs`` 0 are the neighbours in the shards before and after.
    Nodes that also hold a neighbour get their digest as ``node``.
    """
    shard = shard.sort_by("path").combine_chunks()
    paths, n_convs = shard["path"].to_pylist(), shard["n_convs"].to_numpy()
    lengths = np.array([len(p) // KEY for p in paths], np.int64)
    ends = np.cumsum(lengths)
    starts = ends - lengths
    keys = pa.FixedSizeBinaryArray.from_buffers(pa.binary(KEY), int(ends[-1]), [None, pa.py_buffer(b"".join(paths))])
    turns = keys.dictionary_encode().indices.to_numpy().astype(np.int64)
    base, check = pack(turns, starts, lengths)
    nodes = walk(base, check, turns, starts, lengths)

    # One entry per conversation and depth, the root (depth 0) included.
    row = np.repeat(np.arange(len(paths)), lengths + 1)
    first = starts + np.arange(len(paths))
    depth = np.arange(len(nodes)) - first[row]
    above = first[np.maximum(row - 1, 0)] + depth
    shared = (row > 0) & (above < first[row]) & (nodes[above] == nodes)
    n_shared = np.bincount(row[shared], minlength=len(paths))  # depths that the conversation above has, too

    words = np.zeros(len(nodes) + 1, np.int64)
    is_turn = np.flatnonzero(depth > 0)
    of_row = pc.fill_null(pc.list_value_length(shard["words"]), 0).to_numpy()
    words[is_turn[np.repeat(of_row > 0, lengths)]] = pc.list_flatten(shard["words"]).to_numpy()
    after = np.concatenate([[0], np.cumsum(words)])
    last = first + lengths + 1

    def following(from_depth: np.ndarray) -> np.ndarray:
        return after[last[row]] - after[first[row] + from_depth]

    # A node's words count once for each conversation, less once for the node itself.
    saved = n_convs[row] * following(depth) - following(np.maximum(depth, n_shared[row]))
    is_leaf = np.append(n_shared[1:] != lengths[:-1] + 1, True)
    has_new_child = (depth + 1 >= n_shared[row]) & (depth < lengths[row])

    real = n_convs[row] > 0
    totals = {}
    for name, value in (("n_convs", n_convs[row]), ("n_children", has_new_child), ("n_leaves", is_leaf[row]), ("saved_tokens", saved)):
        totals[name] = np.zeros(len(check), np.int64)
        np.add.at(totals[name], nodes[real], value[real].astype(np.int64))
    smallest = np.full(len(check), np.iinfo(np.int64).max)
    np.minimum.at(smallest, nodes[real], pc.fill_null(shard["conv_id"], 0).to_numpy()[row[real]])
    depths = np.zeros(len(check), np.int64)
    depths[nodes] = depth
    hashes = dict(zip(nodes[last - 1][n_convs > 0].tolist(), shard["ends_sha256"].filter(pa.array(n_convs > 0)).to_pylist()))

    names: dict[int, bytes] = {}
    for i in np.flatnonzero(n_convs == 0):
        digest = hashlib.sha256()
        for d in range(lengths[i] + 1):
            digest.update(paths[i][KEY * (d - 1):KEY * d] if d else b"")
            if totals["n_convs"][node := int(nodes[first[i] + d])] == 0:
                break
            names[node] = digest.digest()[:KEY]

    found = np.flatnonzero(totals["n_convs"])
    parents = check[found]
    parent_names = [names.get(p) if n else None for n, p in zip(found.tolist(), parents.tolist())]
    unknown = np.array([name is not None for name in parent_names], bool) | (found == 0)
    return pa.table({
        "conv_id": smallest[found], "depth": depths[found], "parent_conv_id": pa.array(smallest[parents], mask=unknown),
        **{name: total[found] for name, total in totals.items()},
        "ends_sha256": pa.array([hashes.get(n) for n in found.tolist()], pa.string()),
        "node": pa.array([names.get(n) for n in found.tolist()], pa.binary()), "parent": pa.array(parent_names, pa.binary()),
    })


# ------------------------------------------------- copies of conversations

def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted rows ``path_key, conv_id``: the ids of equal keys as one text per batch."""
    for batch in batches:
        if not len(batch):
            continue
        keys, ids = batch.column("path_key"), batch.column("conv_id")
        starts = np.flatnonzero(np.append(True, pc.not_equal(keys[1:], keys[:-1]).to_numpy(zero_copy_only=False)))
        bounds = pa.array(np.append(starts, len(ids)), pa.int32())
        texts = pc.binary_join(pa.ListArray.from_arrays(bounds, ids.cast(pa.string())), ",")
        yield pa.record_batch({
            "path_key": keys.take(pa.array(starts)), "conv_id": ids.take(pa.array(starts)),
            "n_convs": pa.array(np.diff(bounds.to_numpy()), pa.int64()), "ids": texts,
        })


def _hashed_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of ids, sorted by key and first id: one hash for each key."""
    names = ["conv_id", "n_convs", "ends_sha256"]
    key, member, count, digest = None, None, 0, None
    for batch in batches:
        done = []
        for own, first, n, ids in zip(*(batch.column(c).to_pylist() for c in ("path_key", "conv_id", "n_convs", "ids"))):
            if own == key:
                digest.update(b"," + ids.encode())
                count += n
                continue
            if digest:
                done.append((member, count, digest.hexdigest()))
            key, member, count, digest = own, first, n, hashlib.sha256(ids.encode())
        yield pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.string()))], names)
    if digest:
        yield pa.record_batch({"conv_id": [member], "n_convs": [count], "ends_sha256": [digest.hexdigest()]})


def _distinct(paths: DataFrame) -> DataFrame:
    """One row per distinct conversation: its smallest id, number and hash of ids.

    Many copies of one conversation meet as a few long texts, not as rows.
    """
    ids = paths.select("path_key", "conv_id").repartitionByRange("path_key", "conv_id").sortWithinPartitions("path_key", "conv_id")
    texts = ids.mapInArrow(_joined_ids, "path_key binary, conv_id long, n_convs long, ids string")
    return texts.repartition("path_key").sortWithinPartitions("path_key", "conv_id").mapInArrow(
        _hashed_ids, "conv_id long, n_convs long, ends_sha256 string")


def prefix_nodes(conversations: DataFrame) -> DataFrame:
    """All nodes of the trie of ``conversations``.

    The input has one row per conversation, as :func:`digest_turns` makes them.
    A node stands for a distinct sequence of first turns; the root, at depth 0,
    for none.  Returned per node: ``conv_id``, the smallest conversation that
    begins so, and ``depth``, which together name the node; ``parent_conv_id``;
    ``n_convs``; ``n_children``; ``n_leaves`` below or at it; ``saved_tokens``,
    the words in its subtree that need not be read again when each node is read
    once; and ``ends_sha256``, the hash of the ascending, comma-joined ids of the
    conversations that end here.

    A conversation without turns (an empty or NULL array) ends at the root.
    Equal conversations share all their nodes.  An empty table gives no nodes.
    """
    turns = F.coalesce(F.col("turns"), F.array().cast(conversations.schema["turns"].dataType))
    path = F.unhex(F.array_join(F.transform(turns, lambda t: F.hex(t["key"])), ""))
    paths = conversations.select("conv_id", path.alias("path"), F.transform(turns, lambda t: t["words"].cast("long")).alias("words"))
    paths = written(paths.withColumn("path_key", F.unhex(F.sha2("path", 256))), "conversation-paths")
    n_turns = paths.agg(F.sum(F.size("words") + 1)).first()[0] or 0

    sequences = paths.drop("path_key").join(_distinct(paths), "conv_id")
    shards = written(sequences.repartitionByRange(n_turns // SHARD_TURNS + 1, "path").withColumn("shard", F.spark_partition_id()), "trie-shards")
    # One row per shard: the conversations next to its first and last one.
    borders = shards.groupBy("shard").agg(F.min("path").alias("low"), F.max("path").alias("high"))
    order = Window.orderBy("shard")
    neighbours = borders.select("shard", F.array(F.lag("high").over(order), F.lead("low").over(order)).alias("paths"))
    neighbours = neighbours.select("shard", F.explode("paths").alias("path"))
    rows = shards.unionByName(neighbours.where("path is not null").withColumn("n_convs", F.lit(0).cast("long")), allowMissingColumns=True)
    nodes = written(rows.groupBy("shard").applyInArrow(_shard_nodes, _NODES), "trie-nodes")

    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    merged = written(nodes.where("node is not null").groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("parent_conv_id").alias("parent_conv_id"), *sums,
        F.max("ends_sha256").alias("ends_sha256"), F.max("parent").alias("parent")), "trie-borders")
    all_nodes = nodes.where("node is null").unionByName(merged)
    parents = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    linked = all_nodes.where("parent is not null").join(parents, "parent").withColumn("parent_conv_id", F.col("above"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    nothing = F.sha2(F.lit("").cast("binary"), 256)
    return all_nodes.where("parent is null").unionByName(linked.drop("above")).select(
        *columns, F.coalesce("ends_sha256", nothing).alias("ends_sha256"))

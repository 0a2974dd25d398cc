"""A prefix trie over conversations, built in shards of balanced parentheses.

Conversations that start with the same turns share a path from the root. Each
conversation is reduced to a path of 16-byte turn digests, equal paths to one
row, and the distinct paths are range-partitioned in order. Each shard writes
its trie as balanced parentheses in depth-first order: a node opens, its
children follow, and it closes. The excess of opens over closes tells depths; a
tree of its minima over blocks finds where a node closes, so every subtree is
one stretch of the sequence, and counts and sums over it are differences of
running totals.

Only nodes above a border between two shards can lie in several of them. These
shared spines, a few nodes a shard, are merged at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from etabflow.llm.rows import settled
from etabflow.operators.relational import bounded_broadcast

DIGEST_BYTES = 16
#: Ids of equal conversations are joined to texts of about this many ids.
RUN_IDS = 50_000
#: Characters of a text that order turns of the same number and role.
TIE_CHARS = 40
NO_IDS_SHA256 = hashlib.sha256(b"").hexdigest()

_RUNS = "path binary, chars array<int>, first_id long, n long, ids string"
_PATHS = "path binary, chars array<int>, conv_id long, n long, ends_sha256 string"
_NODES = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
    "saved_tokens long, ends_sha256 string, chars long, path binary, parent binary"
)


def turn_digests(conversations: DataFrame) -> DataFrame:
    """``(conv_id, turns)``: each conversation's turns in order, as an array of
    a 16-byte digest of role and text and the text's length in code points.

    Turns are ordered by ``turn``, nulls first, then by role and text. Null
    roles and texts count as empty; other columns are ignored. Texts are read
    one at a time, whatever their length. A turn takes about 100 bytes here,
    and all turns of one conversation must fit into a task.
    """
    role, text = (F.coalesce(conversations[c].cast("string"), F.lit("")) for c in ("role", "text"))
    content = F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text).cast("binary")
    turn = F.struct(
        conversations["turn"], role.alias("role"), F.substring(text, 1, TIE_CHARS).alias("start"),
        F.unhex(F.md5(content)).alias("digest"), F.char_length(text).alias("chars"),
    )
    ordered = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return ordered.select("conv_id", F.transform("turns", lambda t: F.struct(t.digest, t.chars)).alias("turns"))


def _as_path(turns: Column) -> Column:
    """All digests in one binary value, which sorts as the turns do."""
    return F.unhex(F.array_join(F.transform(turns, lambda t: F.hex(t.digest)), ""))


def _batch(rows: list[tuple], columns: dict[str, pa.DataType]) -> pa.RecordBatch:
    values = zip(*rows) if rows else [[]] * len(columns)
    return pa.record_batch([pa.array(v, t) for v, t in zip(values, columns.values())], names=list(columns))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the ids of neighbouring equal paths to texts of bounded length."""
    columns = {"path": pa.binary(), "chars": pa.list_(pa.int32()), "first_id": pa.int64(), "n": pa.int64(), "ids": pa.string()}
    now: tuple = (None, None)
    ids: list[int] = []
    done: list[tuple] = []
    for path, chars, conv_id in _rows(batches):
        if ids and (path != now[0] or len(ids) == RUN_IDS):
            done.append((*now, ids[0], len(ids), ",".join(map(str, ids))))
            ids = []
            if len(done) == 1000:
                yield _batch(done, columns)
                done = []
        now = (path, chars)
        ids.append(conv_id)
    if ids:
        done.append((*now, ids[0], len(ids), ",".join(map(str, ids))))
    yield _batch(done, columns)


def _hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per path, from the sorted texts of its ids."""
    columns = {"path": pa.binary(), "chars": pa.list_(pa.int32()), "conv_id": pa.int64(), "n": pa.int64(), "ends_sha256": pa.string()}
    now: list = []
    done: list[tuple] = []
    for path, chars, first_id, n, ids in _rows(batches):
        if now and path == now[0]:
            now[3] += n
            now[4].update(b"," + ids.encode())
            continue
        if now:
            done.append((*now[:4], now[4].hexdigest()))
            if len(done) == 1000:
                yield _batch(done, columns)
                done = []
        now = [path, chars, first_id, n, hashlib.sha256(ids.encode())]
    if now:
        done.append((*now[:4], now[4].hexdigest()))
    yield _batch(done, columns)


def distinct_paths(paths: DataFrame) -> DataFrame:
    """One row per distinct path: its smallest conversation, how many end there
    and the SHA-256 hash of their ids in order, joined by commas.

    A path that very many conversations share is first spread over range
    partitions, which join its ids to long texts. Only these meet in one task,
    which hashes them one after the other.
    """
    spread = settled(paths).repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    runs = spread.mapInArrow(_join_ids, _RUNS)
    return runs.repartition("path").sortWithinPartitions("path", "first_id").mapInArrow(_hash_ids, _PATHS)


def _block_minima(excess: np.ndarray) -> list[np.ndarray]:
    """Minima of the excess over blocks of 1, 2, 4, ... places, down to two blocks."""
    levels = []
    while True:
        if len(excess) % 2:
            excess = np.append(excess, np.iinfo(np.int64).max)
        levels.append(excess)
        if len(excess) == 2:
            return levels
        excess = np.minimum(excess[::2], excess[1::2])


def find_close(parentheses: np.ndarray, opens: np.ndarray) -> np.ndarray:
    """Where the parentheses opened at ``opens`` close (1 opens, -1 closes).

    That is the first later place whose excess is below the open one's. All
    searches climb to ever larger blocks until one holds such a place, and then
    descend into it.
    """
    excess = np.cumsum(parentheses)
    levels, target = _block_minima(excess), excess[opens] - 1
    at, level, searching = opens + 1, np.zeros(len(opens), np.int64), np.arange(len(opens))
    for k, minima in enumerate(levels):
        here = at[searching]
        found = minima[here] <= target[searching]
        beside = ~found & (here % 2 == 0)
        beside[beside] = minima[here[beside] + 1] <= target[searching[beside]]
        at[searching[beside]] += 1
        level[searching] = k
        searching = searching[~found & ~beside]
        if not len(searching):
            break
        at[searching] = at[searching] // 2 + 1
    for k in range(len(levels) - 1, 0, -1):
        down = np.flatnonzero(level == k)
        left = 2 * at[down]
        at[down] = left + (levels[k - 1][left] > target[down])
        level[down] = k - 1
    return at


def common_turns(a: bytes, b: bytes) -> int:
    """How many turns two paths have in common at their start."""
    size = min(len(a), len(b))
    low, high = 0, size // DIGEST_BYTES
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[: middle * DIGEST_BYTES] == b[: middle * DIGEST_BYTES] else (low, middle - 1)
    return low


def shard_nodes(paths: list[tuple], shared_first: int, shared_last: int) -> Iterator[tuple]:
    """The trie nodes of one shard, from its sorted distinct paths.

    Nodes down to depth ``shared_first`` on the first path and ``shared_last``
    on the last one lie in other shards too (-1: none). They carry their path,
    and count leaves and savings of the shard's own nodes only.
    """
    parentheses: list[int] = []
    depths: list[int] = []
    source: list[int] = []  # the path that opened each node
    before, tall = b"", -1
    for i, (path, *_) in enumerate(paths):
        depth, same = len(path) // DIGEST_BYTES, common_turns(before, path) if i else -1
        parentheses += [-1] * (tall - same) + [1] * (depth - same)
        depths += range(same + 1, depth + 1)
        source += [i] * (depth - same)
        before, tall = path, depth
    parentheses += [-1] * (tall + 1)

    turns, depth = np.array(parentheses, np.int64), np.array(depths, np.int64)
    count = len(depth)
    opens, node = np.flatnonzero(turns == 1), np.arange(count)
    stop = np.searchsorted(opens, find_close(turns, opens))  # a subtree is the nodes from its own to this one

    def subtree_sum(values: np.ndarray) -> np.ndarray:
        totals = np.concatenate(([0], np.cumsum(values)))
        return totals[stop] - totals[node]

    ends_at = np.flatnonzero(np.diff(source, append=-1))  # the last node that a path opens is its end
    ending, smallest = np.zeros(count, np.int64), np.full(count, np.iinfo(np.int64).max)
    ending[ends_at], smallest[ends_at] = [p[3] for p in paths], [p[2] for p in paths]
    members = subtree_sum(ending)
    chars = np.array([paths[i][1][d - 1] if d else 0 for i, d in zip(source, depths)], np.int64)

    parent = np.full(count, -1)
    by_depth = np.argsort(depth, kind="stable")
    levels = np.split(by_depth, np.flatnonzero(np.diff(depth[by_depth])) + 1)
    for above, level in reversed(list(zip(levels, levels[1:]))):
        parent[level] = above[np.searchsorted(above, level) - 1]
        np.minimum.at(smallest, parent[level], smallest[level])

    # The first path's nodes open in a row; the last path's close at the end.
    shared = ((node == depth) & (depth <= shared_first)) | ((stop == count) & (depth <= shared_last))
    own = ~shared
    children = np.bincount(parent[own & (parent >= 0)], minlength=count)
    leaves = subtree_sum(own & (turns[opens + 1] == -1))
    saved = subtree_sum(np.where(own, (members - 1) * chars, 0))
    ends = dict(zip(ends_at.tolist(), (p[4] for p in paths)))
    for i in range(count):
        d, up = depths[i], int(parent[i])
        path = paths[source[i]][0]
        under_shared = up >= 0 and shared[up]
        yield (
            int(smallest[i]), d, None if up < 0 or under_shared else int(smallest[up]), int(members[i]), int(children[i]),
            int(leaves[i]), int(saved[i]), ends.get(i), int(chars[i]),
            path[: d * DIGEST_BYTES] if shared[i] else None,
            path[: (d - 1) * DIGEST_BYTES] if under_shared else None,
        )


def _merge_spines(parts: DataFrame) -> DataFrame:
    """Shared nodes with their totals over all shards."""
    merged = settled(
        parts.groupBy("path", "parent", "depth", "chars").agg(
            F.min("conv_id").alias("conv_id"),
            F.max("ends_sha256").alias("ends_sha256"),
            *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
        )
    )
    inner = merged.groupBy(F.col("parent").alias("path")).agg(F.count("path").alias("shared_children"))
    nodes = merged.join(inner, "path", "left").withColumn("n_children", F.col("n_children") + F.coalesce("shared_children", F.lit(0)))
    # Each shared node adds its own leaf and savings to itself and all nodes above it.
    above = nodes.select(
        F.explode(F.sequence(F.lit(0), F.col("depth").cast("int"))).alias("up"), "path",
        (F.col("n_children") == 0).cast("long").alias("leaf"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saving"),
    )
    added = above.groupBy(F.expr(f"substring(path, 1, {DIGEST_BYTES} * up)").alias("path")).agg(
        F.sum("leaf").alias("leaf"), F.sum("saving").alias("saving")
    )
    return nodes.join(added, "path").select(
        "path", "parent", "conv_id", "depth", "n_convs", "n_children", (F.col("n_leaves") + F.col("leaf")).alias("n_leaves"),
        (F.col("saved_tokens") + F.col("saving")).alias("saved_tokens"), "ends_sha256",
    )


def trie_nodes(conversations: DataFrame) -> DataFrame:
    """One row per distinct start of ``conversations`` (as :func:`turn_digests`
    gives them), from the root, which no turn leads to.

    ``conv_id``: the smallest conversation that starts so; ``depth``: turns;
    ``parent_conv_id``: that of the node above (null for the root);
    ``n_convs``: conversations; ``n_children``; ``n_leaves``: nodes without
    children in the subtree, itself included; ``saved_tokens``: code points
    that storing each node's last text once saves in the subtree;
    ``ends_sha256``: the hash of the ids, ascending and comma-joined, of the
    conversations that end here.

    A conversation without turns (an empty array) belongs to the root. An empty
    table has no nodes. Each ``conv_id`` must occur once.
    """
    paths = conversations.select(_as_path(F.col("turns")).alias("path"), F.col("turns.chars").alias("chars"), "conv_id")
    ordered = settled(distinct_paths(paths)).repartitionByRange("path").sortWithinPartitions("path")
    shards = settled(ordered.withColumn("shard", F.spark_partition_id()))
    # Two paths a shard tell how far neighbouring shards share their nodes.
    edges = shards.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last")).orderBy("shard").collect()
    shared = [-1, *(common_turns(a.last, b.first) for a, b in zip(edges, edges[1:])), -1]
    borders = {edge.shard: (shared[i], shared[i + 1]) for i, edge in enumerate(edges)}
    names = [field.split()[0] for field in _NODES.split(", ")]
    columns = {n: pa.string() if n == "ends_sha256" else pa.binary() if n in ("path", "parent") else pa.int64() for n in names}

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = list(_rows(batches))
        done = []
        for row in shard_nodes([r[:5] for r in rows], *borders[rows[0][5]]) if rows else ():
            done.append(row)
            if len(done) == 10_000:
                yield _batch(done, columns)
                done = []
        yield _batch(done, columns)

    nodes = settled(shards.mapInArrow(build, _NODES))
    spines = settled(_merge_spines(nodes.where(F.col("path").isNotNull())))
    whole = nodes.where(F.col("path").isNull()).drop("path", "chars")
    both = whole.unionByName(spines.withColumn("parent_conv_id", F.lit(None).cast("long")).drop("path"))
    above = spines.select(F.col("path").alias("parent"), F.col("conv_id").alias("shared_parent"))
    return both.join(bounded_broadcast(above), "parent", "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "shared_parent").alias("parent_conv_id"), "n_convs", "n_children",
        "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(NO_IDS_SHA256)).alias("ends_sha256"),
    )

"""Group documents whose SimHash fingerprints differ in a few bits.

Fingerprints within the distance agree on some of the blocks into which their
64 bits are cut, so all that agree on a choice of blocks form a shard. Each
shard has a BK-tree: a node's children are keyed by their Hamming distance to
it, and a search follows only the edges within the radius. Linked fingerprints
are then joined into components.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from etabflow.llm.rows import row_hash, settled
from etabflow.llm.words import blocks
from etabflow.operators.graph import link_components
from etabflow.operators.relational import aggregate_for_join

#: Blocks into which a fingerprint is cut. With 6 blocks and 4 differing bits it
#: belongs to 15 shards of 21 bits, which stay small up to some hundred million
#: fingerprints; each block more makes shards smaller and their number larger.
BLOCKS = 6
_HASH_SEED = 42


def fingerprint(text: bytes, width: int) -> int:
    """The SimHash of a text's word shingles: each bit is set if it is set in
    over half of the shingles' hashes. A text without words has 0."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1)).tolist()
    stops = ends[min(width, len(words)) - 1 :].tolist()
    hashes = np.fromiter((xxh64_intdigest(joined[a:b], _HASH_SEED) for a, b in zip(starts, stops)), np.uint64, len(stops))
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[i : i + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return sum(1 << i for i in np.flatnonzero(2 * counts > len(hashes)).tolist())


def with_fingerprints(docs: DataFrame, text: str, width: int) -> DataFrame:
    """One row per input row: ``row`` (a hash of all its columns), ``doc_id`` and
    ``fingerprint`` (a long)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            prints = [fingerprint((t or "").encode(), width) for t in block["text"].to_pylist()]
            yield pa.record_batch(
                {"row": block["row"], "doc_id": block["doc_id"], "fingerprint": np.array(prints, np.uint64).view(np.int64)}
            )

    rows = docs.select(row_hash(docs).alias("row"), "doc_id", docs[f"`{text}`"].alias("text"))
    return rows.mapInArrow(run, "row long, doc_id long, fingerprint long")


class BKTree:
    """Fingerprints arranged for search by Hamming distance, and the groups that
    links within ``radius`` bits join them into.

    A branch that lies in one group as a whole is skipped once the searched
    fingerprint has joined that group. So very many fingerprints a few bits
    apart don't each have to be compared with all others.
    """

    def __init__(self, radius: int) -> None:
        self._radius = radius
        self._values: list[int] = []
        self._children: list[dict[int, int]] = []
        self._parent: list[int] = []
        #: Whether a node's branch may hold more than one group.
        self._mixed: list[bool] = []

    def _group(self, at: int) -> int:
        parent = self._parent
        while parent[at] != at:
            parent[at] = at = parent[parent[at]]
        return at

    def add(self, value: int) -> list[int]:
        """Add a fingerprint that the tree doesn't hold yet. Returns one
        fingerprint within the radius from each group that it joins."""
        values, children, mixed, group, radius = self._values, self._children, self._mixed, self._group, self._radius
        new = own = len(values)
        values.append(value)
        children.append({})
        mixed.append(False)
        self._parent.append(new)
        links, todo = [], [0] if new else []
        while todo:
            at = todo.pop()
            its = group(at)
            if its == own and not mixed[at]:
                continue
            distance = (values[at] ^ value).bit_count()
            if its != own and distance <= radius:
                self._parent[own] = own = its
                links.append(values[at])
            below = children[at]
            if mixed[at]:
                mixed[at] = any(mixed[child] or group(child) != its for child in below.values())
            todo += [child for edge, child in below.items() if edge != distance and abs(edge - distance) <= radius]
            # The likeliest place for a near fingerprint comes first.
            if distance in below:
                todo.append(below[distance])
        at = 0
        while at != new:
            mixed[at] = mixed[at] or group(at) != own
            at = children[at].setdefault((values[at] ^ value).bit_count(), new)
        return links


def _links(shard: list[int], radius: int) -> Iterator[tuple[int, int]]:
    """Links that join all fingerprints of a shard that are within the radius,
    at most one for each fingerprint and group it joins."""
    tree = BKTree(radius)
    for value in shard:
        for other in tree.add(value):
            yield value, other


def _shard_keys(value: Column, cut_into: int, radius: int) -> Column:
    """The fingerprint's shards: it is cut into blocks, of which ``radius`` may
    differ, so two near fingerprints agree on some choice of the others."""
    edges = [64 * i // cut_into for i in range(cut_into + 1)]
    keys = []
    for choice in combinations(range(cut_into), cut_into - radius):
        mask = sum(((1 << (edges[b + 1] - edges[b])) - 1) << edges[b] for b in choice)
        signed = mask - (1 << 64) if mask >> 63 else mask
        keys.append(F.struct(F.lit(len(keys)).alias("choice"), value.bitwiseAND(F.lit(signed)).alias("bits")))
    return F.array(*keys)


def near_fingerprints(prints: DataFrame, radius: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct fingerprints within
    ``radius`` bits of one another, directly or through others."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, shard, found = None, [], []
        for batch in chain(batches, [None]):
            if batch:
                values = batch["fingerprint"].to_numpy().view(np.uint64).tolist()
                for choice, bits, value in zip(batch["choice"].to_pylist(), batch["bits"].to_pylist(), values):
                    if (choice, bits) != key:
                        found += _links(shard, radius)
                        key, shard = (choice, bits), []
                    shard.append(value)
            else:
                found += _links(shard, radius)
            ends = np.array(found, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.record_batch({"a": ends[:, 0].copy(), "b": ends[:, 1].copy()})
            found = []

    keys = _shard_keys(F.col("fingerprint"), max(BLOCKS, radius + 1), radius)
    sharded = prints.select("fingerprint", F.explode(keys).alias("key")).select("fingerprint", "key.choice", "key.bits")
    return sharded.repartition("choice", "bits").sortWithinPartitions("choice", "bits", "fingerprint").mapInArrow(run, "a long, b long")


def near_duplicate_groups(docs: DataFrame, text: str = "text", width: int = 4, radius: int = 4) -> DataFrame:
    """Group the documents linked by fingerprints at most ``radius`` bits apart.

    One row per input row: ``row`` (a hash of all its columns), ``doc_id``,
    ``fingerprint`` (a long), ``group`` (a fingerprint that names the group) and
    ``component_id``, the smallest doc_id that links lead to. Null, empty and
    white-space texts have fingerprint 0 and are linked like any other. A
    null doc_id gets its group's id; a group without any id has a null one.
    Repeated rows fall into the same group. An empty table gives an empty
    result.
    """
    marked = settled(with_fingerprints(docs, text, width))
    prints = settled(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    # Few fingerprints have links; the others are groups of their own.
    linked = link_components(near_fingerprints(prints.select("fingerprint"), radius))
    linked = linked.select(F.col("node").alias("fingerprint"), F.col("component").alias("group"))
    grouped = settled(
        prints.join(linked, "fingerprint", "left").select("fingerprint", "first", F.coalesce("group", "fingerprint").alias("group"))
    )
    ids = aggregate_for_join(grouped, ["group"], F.min("first").alias("component_id"))
    named = settled(grouped.select("fingerprint", "group").join(ids, "group"))
    return marked.join(named, "fingerprint").select("row", "doc_id", "fingerprint", "group", "component_id")


def keep_one_per_group(docs: DataFrame, text: str = "text", width: int = 4, radius: int = 4) -> DataFrame:
    """The document with the smallest doc_id of each near-duplicate group, with
    all columns of ``docs``. A document without an id stays only if its whole
    group has none; of rows equal in all columns one stays."""
    groups = near_duplicate_groups(docs, text, width, radius)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first")
    chosen = groups.groupBy("group").agg(first).select("first.row")
    copies = Window.partitionBy("row").orderBy("row")
    return (
        docs.select(row_hash(docs).alias("row"), F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("document"))
        .join(chosen, "row", "left_semi")
        .withColumn("copy", F.row_number().over(copies))
        .where("copy = 1")
        .select("document.*")
    )

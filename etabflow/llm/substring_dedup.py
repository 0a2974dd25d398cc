"""Remove long passages that an earlier document holds, by relative
Lempel-Ziv parsing.

A document is factored against a reference: each factor is the longest stretch
that the reference holds too. The reference is all earlier text, so it is cut
into blocks by content: every window of ``width`` words belongs to the block of
its anchor, the smallest hash among its short word runs. A passage of windows
with one anchor goes to that anchor's block alone, since no other block can
hold any of its windows. In its block it is parsed greedily; a factor of at
least one window is a duplicate span. Windows across the border of two factors
are looked up on their own, so none is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from etabflow.llm import words as W

#: Words in the runs among which a window's anchor is chosen.
ANCHOR_WORDS = 4
#: Bytes kept of a window's hash. Windows are only compared with others of the
#: same 64-bit anchor.
WINDOW_BYTES = 6


def _passages(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in W.blocks(batches):
            data, offsets = W.text_bytes(block["text"])
            starts, ends, bounds = W.words(data, offsets)
            hashes = W.word_hashes(data, starts, ends)
            inside = W.windows_inside(bounds, width)
            if not inside.any():
                continue
            windows = W.window_hashes(hashes, width)
            runs = W.window_hashes(hashes, ANCHOR_WORDS)
            anchors = runs[: len(windows)].copy()
            for i in range(1, width - ANCHOR_WORDS + 1):
                np.minimum(anchors, runs[i : i + len(windows)], out=anchors)
            at = np.flatnonzero(inside)
            text = np.searchsorted(bounds, at, "right") - 1
            anchors, windows = anchors[at], windows[at]
            new = np.ones(len(at), bool)
            new[1:] = (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1])
            first = np.flatnonzero(new)
            codes = windows.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :WINDOW_BYTES]
            ends_at = np.append(first[1:], len(at)).astype(np.int32) * WINDOW_BYTES
            codes = pa.Array.from_buffers(
                pa.binary(),
                len(first),
                [None, pa.py_buffer(np.concatenate((np.zeros(1, np.int32), ends_at))), pa.py_buffer(np.ascontiguousarray(codes))],
            )
            yield pa.record_batch(
                {
                    "anchor": anchors[first].view(np.int64),
                    "doc_id": block["doc_id"].take(pa.array(text[first])),
                    "row": block["row"].take(pa.array(text[first])),
                    "start": (at[first] - bounds[text[first]]).astype(np.int32),
                    "windows": codes,
                }
            )

    return run


class ReferenceBlock:
    """The windows of earlier documents that share an anchor, in order."""

    def __init__(self) -> None:
        self._text: list[bytes] = []
        self._places: dict[bytes, int] = {}
        self._passages: set[bytes] = set()

    def factors(self, passage: bytes) -> Iterator[tuple[int, int]]:
        """Greedy parse of a passage: (first window, windows) of each factor."""
        count = len(passage) // WINDOW_BYTES
        if passage in self._passages:
            yield 0, count
            return
        windows = [passage[i : i + WINDOW_BYTES] for i in range(0, len(passage), WINDOW_BYTES)]
        at = 0
        while at < count:
            place = self._places.get(windows[at])
            if place is None:
                at += 1
                continue
            length = 1
            while at + length < count and self._text[place + length : place + length + 1] == [windows[at + length]]:
                length += 1
            yield at, length
            at += length

    def add(self, passage: bytes) -> None:
        if passage in self._passages:
            return
        self._passages.add(passage)
        for i in range(0, len(passage), WINDOW_BYTES):
            window = passage[i : i + WINDOW_BYTES]
            if window not in self._places:
                self._places[window] = len(self._text)
                self._text.append(window)


def _parse(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor = doc_id = None
        block, waiting = ReferenceBlock(), []
        for batch in batches:
            anchors = batch["anchor"].to_numpy()
            same = anchors[1:] == anchors[:-1]
            # A passage alone with its anchor has nothing to be compared with.
            shared = np.zeros(len(anchors), bool)
            shared[1:] |= same
            shared[:-1] |= same
            shared[[0, -1]] = True
            rows = batch.filter(pa.array(shared))
            spans: list[tuple[int, int, int, int]] = []
            for key, doc, row, start, passage in zip(*(rows[c].to_pylist() for c in ("anchor", "doc_id", "row", "start", "windows"))):
                if key != anchor:
                    anchor, doc_id, block, waiting = key, doc, ReferenceBlock(), [passage]
                    continue
                if doc != doc_id:
                    for earlier in waiting:
                        block.add(earlier)
                    doc_id, waiting = doc, []
                spans += [(row, start + at, length + width - 1, doc) for at, length in block.factors(passage)]
                waiting.append(passage)
            yield pa.record_batch(
                {
                    "doc_id": pa.array([s[3] for s in spans], pa.int64()),
                    "row": pa.array([s[0] for s in spans], pa.int32()),
                    "start": pa.array([s[1] for s in spans], pa.int32()),
                    "length": pa.array([s[2] for s in spans], pa.int32()),
                }
            )

    return run


def duplicate_spans(docs: DataFrame, width: int) -> DataFrame:
    """Stretches of words (``doc_id``, ``row``, ``start``, ``length``) that a document with
    a smaller ``doc_id`` holds; ``docs`` has ``row``, ``doc_id`` and ``text``."""
    passages = docs.where("doc_id is not null").mapInArrow(
        _passages(width), "anchor long, doc_id long, row int, start int, windows binary"
    )
    return (
        passages.repartition("anchor")
        .sortWithinPartitions("anchor", "doc_id")
        .mapInArrow(_parse(width), "doc_id long, row int, start int, length int")
    )


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in W.blocks(batches):
        kept, totals, removed = [], [], []
        for text, spans in zip(block["text"].to_pylist(), block["spans"].to_pylist()):
            words = (text or "").encode().split()
            totals.append(len(words))
            if spans:
                stays = np.ones(len(words), bool)
                for span in spans:
                    stays[span["start"] : span["start"] + span["length"]] = False
                words = [words[i] for i in np.flatnonzero(stays).tolist()]
            removed.append(totals[-1] - len(words))
            kept.append(b" ".join(words).decode())
        yield pa.record_batch(
            {"doc_id": block["doc_id"], "n_words": pa.array(totals, pa.int64()), "n_removed": pa.array(removed, pa.int64()), "kept": pa.array(kept, pa.string())}
        )


def remove_repeated_passages(docs: DataFrame, width: int = 13, text: str = "text") -> DataFrame:
    """Remove each word in a window of ``width`` words that also occurs in a
    document with a smaller ``doc_id``.

    One row per input row: ``doc_id``, ``n_words``, ``n_removed`` and ``kept``
    (the remaining words, joined by single spaces). Windows are judged on the
    input, not on what is left. Null and empty texts have no words. Rows with
    the same doc_id don't count as copies of each other, and rows with a null
    one are neither changed nor compared with. An empty table gives an empty
    result.
    """
    rows = docs.select("doc_id", F.col(f"`{text}`").alias("text"))
    # The short hash tells apart the few rows that may share a doc_id.
    rows = rows.withColumn("row", F.hash("text"))
    spans = duplicate_spans(rows, width).groupBy("doc_id", "row").agg(F.collect_set(F.struct("start", "length")).alias("spans"))
    return (
        rows.join(spans, ["doc_id", "row"], "left")
        .select("doc_id", "text", "spans")
        .mapInArrow(_cut, "doc_id long, n_words long, n_removed long, kept string")
    )

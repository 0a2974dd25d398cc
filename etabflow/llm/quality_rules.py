"""Filter texts by rules whose thresholds follow the data.

A share of symbols that is odd in one source is normal in another. Each rule's
cutoff therefore comes from the distribution of its measure within the
document's language and source, held in mergeable quantile sketches: tasks
sketch their rows, and sketches merge into those of a source, a language and
the whole table. The fewer documents a group has, the more it leans on the
wider one. The cutoffs are then joined to the documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from etabflow.llm import words as W
from etabflow.llm.rows import settled

#: Words in a window that counts as repeated.
REPEAT_WINDOW = 5
SYMBOLS = "#*$%&|<>"


def _share(count: str, size: str) -> str:
    """The logarithm of a share, without what chance may have added to the count
    (two standard deviations). No count at all stands for half a one."""
    return f"ln((greatest({count} - 2 * sqrt({count}), 0) + 0.5) / ({size} + 1))"


#: What each rule measures (too much of it is bad). Its cutoff lies so many times
#: the distance from lower quartile to median above the median; on a logarithmic
#: scale, so that no unit matters. Bad texts fill the upper end of a measure, so up
#: to half of a group can be bad before they move its cutoff to their own level.
MEASURES = {
    "symbol_share": (_share("n_symbols", "word_chars"), 6),
    "repeat_share": (_share("n_repeat_words", "n_words"), 6),
    "duplicate_lines": (_share("n_dup_lines", "n_words"), 6),
    "word_length": ("ln(word_chars / greatest(n_words, 1))", 9),
}
#: A text with at most so many symbols, repeated words or lines never fails for them.
CHANCE = 4
#: With this many documents, a group's own quartiles count as much as those of the
#: wider group that it belongs to.
EVEN_DOCUMENTS = 50

_IS_SYMBOL = np.zeros(256, bool)
_IS_SYMBOL[[ord(c) for c in SYMBOLS]] = True


def _repeated(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Words of each text within a window that the text holds twice or more."""
    inside = np.flatnonzero(W.windows_inside(bounds, REPEAT_WINDOW))
    text = np.searchsorted(bounds, inside, "right") - 1
    keys = W.mix(W.window_hashes(hashes, REPEAT_WINDOW)[inside] + text.astype(np.uint64))
    order = np.argsort(keys)
    equal = keys[order][1:] == keys[order][:-1]
    twice = np.zeros(len(order), bool)
    twice[order[1:][equal]] = twice[order[:-1][equal]] = True
    change = np.zeros(int(bounds[-1]) + 1, np.int64)
    np.add.at(change, inside[twice], 1)
    np.add.at(change, inside[twice] + REPEAT_WINDOW, -1)
    covered = np.concatenate(([0], np.cumsum(np.cumsum(change[:-1]) > 0)))
    return np.diff(covered[bounds])


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in W.blocks(batches):
        data, offsets = W.text_bytes(block["text"])
        starts, ends, bounds = W.words(data, offsets)
        upto = lambda marks: np.searchsorted(np.flatnonzero(marks), offsets)
        word_bytes = np.diff(np.concatenate(([0], np.cumsum(ends - starts)))[bounds])
        duplicate_lines = []
        for text in block["text"].to_pylist():
            lines = [line for line in (text or "").split("\n") if line.strip(W.WHITE_SPACE)]
            duplicate_lines.append(len(lines) - len(set(lines)))
        yield pa.record_batch(
            {
                "row": block["row"],
                "n_words": np.diff(bounds),
                "word_chars": word_bytes - np.diff(upto((data & 0xC0) == 0x80)),
                "n_symbols": np.diff(upto(_IS_SYMBOL[data])),
                "n_dup_lines": pa.array(duplicate_lines, pa.int64()),
                "n_repeat_words": _repeated(W.word_hashes(data, starts, ends), bounds),
            }
        )


def text_counts(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id", "lang", "source")) -> DataFrame:
    """Counts over the whole text of each row, beside the columns to ``keep``
    (in the struct ``row``): ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols``, ``n_dup_lines`` (lines with a word that equal an earlier
    one) and ``n_repeat_words``. All are 0 for null and empty texts."""
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in keep]).alias("row"), docs[f"`{text}`"].alias("text"))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return rows.mapInArrow(_counts, rows.select("row", *[F.lit(0).cast("long").alias(n) for n in names]).schema)


def _usual() -> Column:
    """Each measure's median and the distance from its lower quartile to it."""
    at = lambda name, q: F.kll_sketch_get_quantile_double(name, F.lit(q))
    return F.struct(*[F.array(at(name, 0.5), at(name, 0.5) - at(name, 0.25)).alias(name) for name in MEASURES])


def _blended(own: Column, documents: Column, wider: Column) -> Column:
    """What is usual in a group of so many documents, leaning on a wider group.
    Where the two differ, the distance grows by their doubt about the median."""
    part = documents / (documents + EVEN_DOCUMENTS)

    def both(name: str) -> Column:
        median, distance = (part * own[name][i] + (1 - part) * wider[name][i] for i in (0, 1))
        return F.array(median, distance + part * (1 - part) * F.abs(own[name][0] - wider[name][0]))

    return F.struct(*[both(name).alias(name) for name in MEASURES])


def adaptive_cutoffs(counts: DataFrame) -> DataFrame:
    """Cutoffs per language and source (``lang``, ``source`` and a column per
    measure). The quartiles of a source are blended with those of its language by
    number of documents, and those of a language with the whole table's."""
    sketches = [F.kll_sketch_agg_double(F.expr(measure)).alias(name) for name, (measure, _) in MEASURES.items()]
    sketched = settled(counts.groupBy("row.lang", "row.source").agg(F.count(F.lit(1)).alias("documents"), *sketches))
    merged = [F.sum("documents").alias("documents"), *[F.kll_merge_agg_double(name).alias(name) for name in MEASURES]]

    overall = sketched.agg(*merged).where("documents > 0").select(_usual().alias("q")).first()
    known = lambda name: F.array(*[F.lit(overall.q[name][i] if overall else None).cast("double") for i in (0, 1)])
    overall = F.struct(*[known(name).alias(name) for name in MEASURES])
    language = sketched.groupBy("lang").agg(*merged).select("lang", _blended(_usual(), F.col("documents"), overall).alias("usual")).alias("l")
    own = sketched.select("lang", "source", "documents", _usual().alias("own")).alias("o")
    joined = own.join(language, F.col("o.lang").eqNullSafe(F.col("l.lang")))
    joined = joined.select("o.lang", "o.source", _blended(F.col("own"), F.col("documents"), F.col("usual")).alias("q"))
    return joined.select("lang", "source", *[(F.col("q")[name][0] + fence * F.col("q")[name][1]).alias(name) for name, (_, fence) in MEASURES.items()])


def judge_quality(docs: DataFrame, text: str = "text") -> DataFrame:
    """Judge each document by fixed minimum rules and by adaptive cutoffs.

    One row per input row: ``doc_id``, the counts of ``text_counts``,
    ``base_failed`` (under 10 words, or over a fifth of them in repeated
    windows) and ``kept`` (neither that nor above a cutoff of its language and
    source). Null and empty texts fail. A null language or source is a group
    like any other; repeated rows are judged alike. An empty table gives an
    empty result.
    """
    counts = settled(text_counts(docs, text))
    base_failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    counts = counts.withColumn("base_failed", base_failed)
    # Texts that fail anyway say nothing about what is usual in a source.
    cutoffs = adaptive_cutoffs(counts.where(~F.col("base_failed"))).alias("c")
    same_group = F.col("row.lang").eqNullSafe(F.col("c.lang")) & F.col("row.source").eqNullSafe(F.col("c.source"))
    counted = {"symbol_share": "n_symbols", "repeat_share": "n_repeat_words", "duplicate_lines": "n_dup_lines"}
    above = F.lit(False)
    for name, (measure, _) in MEASURES.items():
        above = above | ((F.expr(measure) > F.col(f"c.{name}")) & (F.col(counted.get(name, "n_words")) > CHANCE))
    names = [c for c in counts.columns if c != "row"]
    kept = ~F.col("base_failed") & ~F.coalesce(above, F.lit(False))
    return counts.join(cutoffs, same_group, "left").select("row.doc_id", *names, kept.alias("kept"))

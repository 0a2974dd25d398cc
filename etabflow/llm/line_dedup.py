"""Remove lines that many documents share, with levelled runs of line hashes.

Documents arrive in batches. Lines already known to be common are settled: a
new batch leaves them out by a merge anti-join against the common-line runs,
and adds the counts of its other lines as a sorted run of its own. When a
level holds ``FAN_IN`` runs they are merged into one run of the next level, so
there are never more than a few runs to read. All work is DataFrame
operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from etabflow.llm.rows import row_hash
from etabflow.llm.words import WHITE_SPACE
from etabflow.operators.relational import aggregate_for_join
from etabflow.session import new_work_path

#: Runs that a level holds before they are merged into the next level.
FAN_IN = 3

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _lower_ascii(text: Column) -> Column:
    """A-Z in lower case, other letters unchanged (``lower`` does just that
    where every character is ASCII, and faster)."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _UPPER, _UPPER.lower()))


def line_keys(text: Column) -> Column:
    """The hash of every line's key, in order; null for lines without a key."""

    def key(line: Column) -> Column:
        bare = F.btrim(line, F.lit(WHITE_SPACE))
        return F.when(bare != "", F.xxhash64(bare))

    return F.transform(F.split(_lower_ascii(text), "\n"), key)


class LineRuns:
    """Sorted runs of (line, documents) in a folder shared by all executors.

    ``min_documents`` is the number of documents from which a line counts as
    common.
    """

    def __init__(self, spark: SparkSession, min_documents: int):
        self._spark = spark
        self._min_documents = min_documents
        self._folder = new_work_path(spark, "line-runs")
        self._levels: list[list[str]] = [[]]
        self._written = 0

    def _write(self, run: DataFrame) -> str:
        self._written += 1
        path = f"{self._folder}/run-{self._written}"
        run.sortWithinPartitions("line").write.parquet(path)
        return path

    def _merged(self, runs: list[str]) -> DataFrame:
        table = self._spark.read.schema("line long, documents long").parquet(*runs)
        return aggregate_for_join(table, ["line"], F.sum("documents").alias("documents"))

    def _common_in(self, runs: list[str]) -> DataFrame:
        return self._merged(runs).where(F.col("documents") >= self._min_documents).select("line")

    def add(self, lines: DataFrame) -> None:
        """Add a batch: one row (``line``) per document and distinct line."""
        if compacted := [run for level in self._levels[1:] for run in level]:
            lines = lines.join(self._common_in(compacted), "line", "left_anti")
        self._levels[0].append(self._write(lines.groupBy("line").agg(F.count(F.lit(1)).alias("documents"))))
        level = 0
        while len(self._levels[level]) >= FAN_IN:
            if level + 1 == len(self._levels):
                self._levels.append([])
            self._levels[level + 1].append(self._write(self._merged(self._levels[level])))
            self._levels[level] = []
            level += 1

    def common(self) -> DataFrame:
        """The common lines of all batches so far, one row (``line``) each."""
        return self._common_in([run for level in self._levels for run in level])


def drop_common_lines(
    docs: DataFrame, min_documents: int = 10, text: str = "text", batches: int = 4
) -> DataFrame:
    """Drop every line whose key occurs in at least ``min_documents`` rows.

    A line's key is the line without outer ASCII white space and with A-Z in
    lower case; a line with an empty key always stays. The result has one row
    per input row: ``document`` (all its columns, so that no name can clash),
    ``n_lines`` (before dropping), ``n_dropped`` and ``kept`` (the other
    lines, joined by line feeds).

    A null or empty text is one empty line and stays empty. A repeated row
    counts as a document each time. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    rows = docs.select(
        F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("document"),
        F.coalesce(docs[f"`{text}`"], F.lit("")).alias("text"),
        row_hash(docs).alias("row"),
    )
    folder = new_work_path(spark, "line-keys")
    (
        rows.select("row", F.array_compact(F.array_distinct(line_keys(F.col("text")))).alias("keys"))
        .select("row", F.explode("keys").alias("line"), F.pmod(F.spark_partition_id(), F.lit(batches)).alias("batch"))
        .write.partitionBy("batch")
        .parquet(folder)
    )
    lines = spark.read.schema("row long, line long, batch int").parquet(folder)
    runs = LineRuns(spark, min_documents)
    for batch in range(batches):
        runs.add(lines.where(F.col("batch") == batch).select("line"))

    hits = lines.select("row", "line").join(runs.common(), "line")
    hits = hits.groupBy("row").agg(F.collect_set("line").alias("common"))
    pieces = F.split("text", "\n")
    stays = F.filter(
        F.arrays_zip(pieces.alias("line"), line_keys(F.col("text")).alias("key")),
        lambda x: x["key"].isNull() | ~F.array_contains(F.col("common"), x["key"]),
    )
    touched = F.col("common").isNotNull()
    return (
        rows.join(hits, "row", "left")
        .select("document", "text", F.size(pieces).cast("long").alias("n_lines"), F.when(touched, stays).alias("stays"))
        .select(
            "document",
            "n_lines",
            F.when(F.col("stays").isNull(), F.lit(0)).otherwise(F.col("n_lines") - F.size("stays")).cast("long").alias("n_dropped"),
            F.when(F.col("stays").isNull(), F.col("text")).otherwise(F.array_join("stays.line", "\n")).alias("kept"),
        )
    )

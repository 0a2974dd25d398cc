"""Exports of the published register.

* ``export`` writes one result to Parquet and spreadsheet CSV under a
  run-stamped name. The Parquet is written first and the CSV is produced from
  the Parquet just written, so the joins run once for both outputs.
* ``write_by_department`` writes one Parquet partition per department in a
  single job.
* ``resumable_department_export`` writes the same partitioned data set group by
  group, so that a restart after a stop completes it without loss or
  duplication and repeats one group at most. ``erase_sites`` removes sites from it.
* ``replaceable_export`` is an ``export`` that a later one of the same name replaces.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable
from dataclasses import dataclass, replace
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from etabflow.plans import attempts
from etabflow.session import HadoopFS
from etabflow.sources.files import read_excel_csv, write_excel_csv, write_parquet


def base_name(department: str | None, run_at: _dt.datetime) -> str:
    """'sourcing_<department or FRANCE>_<yyyyMMdd_HHmm>'."""
    return f"sourcing_{department or 'FRANCE'}_{run_at.strftime('%Y%m%d_%H%M')}"


@dataclass(frozen=True)
class ExportPaths:
    base_name: str
    parquet: str
    csv: str
    # Folders of replaced exports that remain, for their owner to delete.
    left_over: tuple[str, ...] = ()


def export(
    df: DataFrame,
    output_dir: str,
    department: str | None,
    run_at: _dt.datetime,
    single_csv_file: bool = False,
) -> ExportPaths:
    """Write ``df`` as Snappy Parquet, then as spreadsheet CSV from the
    Parquet read back. Both land under ``output_dir`` with the run's name."""
    name = base_name(department, run_at)
    paths = ExportPaths(name, f"{output_dir}/{name}.parquet", f"{output_dir}/{name}.csv")
    write_parquet(df, paths.parquet)
    spark = df.sparkSession
    written = spark.read.parquet(paths.parquet)
    write_excel_csv(written, paths.csv, single_file=single_csv_file)
    return paths


def export_report(spark: SparkSession, paths: ExportPaths, schema: str) -> DataFrame:
    """One row per format with the number of data rows read back."""
    parquet_rows = spark.read.parquet(paths.parquet).count()
    csv_rows = read_excel_csv(spark, paths.csv, schema).count()
    return spark.createDataFrame(
        [("parquet", paths.base_name, parquet_rows), ("csv", paths.base_name, csv_rows)],
        "format string, base_name string, row_count bigint",
    )


# Off, a join keeps the partitioning of its inputs if that is by some of its keys.
JOIN_BY_ALL_KEYS = "spark.sql.requireAllClusterKeysForCoPartition"


def write_by_department(df: DataFrame, path: str, column: str = "departement", clustered: bool = False) -> None:
    """One Parquet partition folder per department, in one job.

    Rows are clustered by department with a rebalance, so each task writes
    few partitions while adaptive execution still splits a department that
    holds a large share of all rows into several tasks. Rows that come
    ``clustered`` by department already are written without that shuffle.
    """
    conf = df.sparkSession.conf
    before = conf.get(JOIN_BY_ALL_KEYS)
    if clustered:
        conf.set(JOIN_BY_ALL_KEYS, "false")
    try:
        (
            (df if clustered else df.hint("rebalance", column))
            .write.mode("errorifexists")
            .option("compression", "snappy")
            .partitionBy(column)
            .parquet(path)
        )
    finally:
        conf.set(JOIN_BY_ALL_KEYS, before)


def read_by_department(
    spark: SparkSession, path: str, schema: str, column: str = "departement"
) -> DataFrame:
    """Read a department-partitioned data set with ``schema`` (which names
    ``column`` as text, so codes such as '01' keep their leading zero)."""
    df = spark.read.schema(schema).option("basePath", path).parquet(path)
    return df.select(column, *[c for c in df.columns if c != column])


# The partition value that Spark writes for null and for empty text.
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


def current_departments(fs: HadoopFS, path: str, column: str = "departement") -> dict[str, str]:
    """The folder that holds each department: that of the latest complete
    attempt which wrote it. Keys are partition values."""
    folders = {}
    for attempt in attempts.finished(fs, path):
        for name in fs.list_names(attempt):
            if name.startswith(f"{column}="):
                folders[unquote(name[len(column) + 1 :])] = f"{attempt}/{name}"
    return folders


def resumable_department_export(
    df: DataFrame,
    path: str,
    column: str = "departement",
    group_size: int = 25,
    on_group_done: Callable[[list[str]], None] | None = None,
    clustered: bool = False,
    departments: DataFrame | None = None,
) -> list[str]:
    """Write ``df`` partitioned by department so the run can be resumed.

    Departments are written in groups of ``group_size``, each by one job whose
    filter reaches the scans. Each group is an attempt of its own (see
    :mod:`etabflow.plans.attempts`): a run that follows a stop skips the
    complete ones, and the folder of the group that was being written stays
    unread.

    ``clustered`` is that of :func:`write_by_department`. ``departments`` has the
    values of ``column`` in ``df``, where they can be had without its joins.

    Readers use :func:`read_department_export`. Returns the partition values
    written by this call.
    """
    spark = df.sparkSession
    fs = HadoopFS(spark, path)
    done = set(current_departments(fs, path, column))
    source = df if departments is None else departments
    present = [row[0] for row in source.select(F.col(column).cast("string")).distinct().collect()]
    # Null and empty text share a partition and so belong to one group.
    values: dict[str, list[str | None]] = {}
    for value in present:
        values.setdefault(value or NO_VALUE, []).append(value)
    todo = sorted(set(values) - done)
    for start in range(0, len(todo), group_size):
        group = todo[start : start + group_size]
        wanted = F.col(column).isin([v for name in group for v in values[name] if v is not None])
        if any(None in values[name] for name in group):
            wanted = wanted | F.col(column).isNull()
        attempt = attempts.new_attempt(fs, path)
        write_by_department(df.where(wanted), attempt, column, clustered)
        attempts.finish(fs, path, attempt)
        if on_group_done is not None:
            on_group_done(group)
    return todo


def read_department_export(
    spark: SparkSession, path: str, schema: str, column: str = "departement"
) -> DataFrame:
    """Read the completed departments of a resumable export."""
    folders = current_departments(HadoopFS(spark, path), path, column)
    if not folders:
        return spark.createDataFrame([], schema)
    df = spark.read.schema(schema).option("basePath", path).parquet(*folders.values())
    return df.select(column, *[c for c in df.columns if c not in (column, attempts.ATTEMPT)])


def erase_sites(
    spark: SparkSession, path: str, erased: DataFrame, schema: str, column: str = "departement"
) -> list[str]:
    """Erase the rows of the sirets in ``erased`` from a department export.

    Only departments that hold such a row are written again, without them, as
    one attempt that then takes their place. A stop midway loses nothing, and
    running it again finishes the work. No other run may write to ``path``
    meanwhile.

    The replaced folders, and those that stopped runs left behind, are deleted
    where this process made them. Returns the others: they may still hold
    erased rows, and their owner has to delete them.
    """
    fs = HadoopFS(spark, path)
    stored = read_department_export(spark, path, schema, column)
    erased = erased.select("siret").distinct()
    hit = [row[0] for row in stored.join(erased, "siret", "left_semi").select(column).distinct().collect()]
    if hit:
        wanted = F.col(column).isin([value for value in hit if value is not None])
        if None in hit:
            wanted = wanted | F.col(column).isNull()
        attempt = attempts.new_attempt(fs, path)
        write_by_department(stored.where(wanted).join(erased, "siret", "left_anti"), attempt, column)
        folders = current_departments(fs, path, column)
        for value in hit:
            # A department that lost all its rows needs its folder as well.
            fs.mkdirs(f"{attempt}/{folders[value or NO_VALUE].rsplit('/', 1)[1]}")
        attempts.finish(fs, path, attempt)
    current = set(current_departments(fs, path, column).values())
    complete = attempts.finished(fs, path)
    replaced = [f"{a}/{name}" for a in complete for name in fs.list_names(a) if f"{a}/{name}" not in current]
    return attempts.discard(fs, replaced + attempts.unfinished(fs, path))


def replaceable_export(
    df: DataFrame,
    output_dir: str,
    department: str | None,
    run_at: _dt.datetime,
    single_csv_file: bool = False,
) -> ExportPaths:
    """:func:`export` that takes the place of an earlier one with the same name.

    Both formats lie in one attempt under ``output_dir/<name>`` and are
    replaced together once both are complete; :func:`current_export` finds
    them. What they replace, and what stopped runs left, is deleted where this
    process made it; the other folders are named in ``left_over``.
    """
    spark = df.sparkSession
    path = f"{output_dir}/{base_name(department, run_at)}"
    fs = HadoopFS(spark, path)
    earlier = attempts.finished(fs, path) + attempts.unfinished(fs, path)
    attempt = attempts.new_attempt(fs, path)
    paths = export(df, attempt, department, run_at, single_csv_file)
    attempts.finish(fs, path, attempt)
    return replace(paths, left_over=tuple(attempts.discard(fs, earlier)))


def current_export(
    spark: SparkSession, output_dir: str, department: str | None, run_at: _dt.datetime
) -> ExportPaths | None:
    """The latest complete :func:`replaceable_export` of that name, if any."""
    name = base_name(department, run_at)
    complete = attempts.finished(HadoopFS(spark, output_dir), f"{output_dir}/{name}")
    if not complete:
        return None
    return ExportPaths(name, f"{complete[-1]}/{name}.parquet", f"{complete[-1]}/{name}.csv")


def read_both_formats(spark: SparkSession, paths: ExportPaths, schema: str) -> DataFrame:
    """The rows of an export's Parquet and CSV, told apart by ``format``."""
    parquet = spark.read.schema(schema).parquet(paths.parquet)
    csv = read_excel_csv(spark, paths.csv, schema)
    return parquet.select(F.lit("parquet").alias("format"), "*").unionByName(
        csv.select(F.lit("csv").alias("format"), "*")
    )

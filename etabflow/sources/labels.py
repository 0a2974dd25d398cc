"""Zone code-to-label references: CSV files, raw CSV lines and zone features.

Label files come from several publishers with different header spellings.
The code column is the first header matching, ignoring case, one of
:data:`CODE_HEADERS`; the label column likewise from :data:`LABEL_HEADERS`.
When two headers differ only in case, the later one in the file wins. A file
lacking either column is unusable, and lookups then fall back to the code.
"""

from __future__ import annotations

import csv
import io

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from etabflow.operators.relational import bounded_broadcast, smallest_per_key
from etabflow.sources.files import csv_options, write_plain_csv

# Accepted spellings of the zone-code header, in priority order.
CODE_HEADERS = ("code_qp", "qp", "cod_var", "codeqpv", "code_qpv")
# Accepted spellings of the zone-label header, in priority order.
LABEL_HEADERS = ("lib_qp", "libqpv", "lib_qpv", "lib_var")

_BOM = "\ufeff"


def resolve_header(names: list[str]) -> tuple[int | None, int | None]:
    """Positions of the code and label columns in a header, or None."""

    def find(candidates: tuple[str, ...]) -> int | None:
        for cand in candidates:
            hits = [i for i, n in enumerate(names) if n.lower() == cand]
            if hits:
                return hits[-1]
        return None

    return find(CODE_HEADERS), find(LABEL_HEADERS)


def _positional_schema(width: int) -> T.StructType:
    return T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(width)])


def read_label_csv(spark: SparkSession, path: str) -> DataFrame | None:
    """Read a comma-separated label file into one label per code.

    Returns ``(qpv_code, nom_qpv)`` with the smallest non-null label per
    non-null code, or None when the file is missing, empty, or its header
    resolves no code or no label column. All values stay text.
    """
    try:
        first = spark.read.text(path).first()
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return None
        raise
    if first is None:
        return None
    header = first[0].lstrip(_BOM)
    names = next(csv.reader(io.StringIO(header)), [])
    code_idx, label_idx = resolve_header(names)
    if code_idx is None or label_idx is None:
        return None
    opts = csv_options()
    raw = (
        spark.read.schema(_positional_schema(len(names)))
        .options(**opts)
        .option("header", True)
        .option("multiLine", True)
        .csv(path)
    )
    pairs = raw.select(
        F.col(f"c{code_idx}").alias("qpv_code"), F.col(f"c{label_idx}").alias("nom_qpv")
    )
    return smallest_per_key(pairs, "qpv_code", "nom_qpv", drop_null_keys=True)


def write_label_csv(labels: DataFrame, path: str) -> None:
    """Write ``(qpv_code, nom_qpv)`` as a CSV with header ``code_qp,lib_qp``."""
    write_plain_csv(
        labels.select(F.col("qpv_code").alias("code_qp"), F.col("nom_qpv").alias("lib_qp")),
        path,
    )


def _parse_fields(line: Column, width: int) -> Column:
    """Fields of one CSV line as an array of ``width`` texts (missing: null)."""
    ddl = ", ".join(f"c{i} string" for i in range(width))
    parsed = F.from_csv(line, F.lit(ddl), csv_options())
    return F.array(*[parsed[f"c{i}"] for i in range(width)])


def _header_width(lines: DataFrame) -> int:
    """Upper bound on the number of header fields across files."""
    row = (
        lines.where(F.col("line_no") == 1)
        .agg(F.max(F.size(F.split("line", ",", -1))).alias("w"))
        .first()
    )
    return int(row["w"] or 1)


def label_header_resolution(lines: DataFrame, width: int | None = None) -> DataFrame:
    """Per file: the headers serving as code and label, and whether usable.

    ``lines`` holds raw lines ``(file_name, line_no, line)``; line 1 is the
    header, a leading byte-order mark not part of it. ``width`` bounds the
    number of header fields (computed when not given).
    """
    width = width or _header_width(lines)
    headers = (
        lines.where(F.col("line_no") == 1)
        .select("file_name", F.regexp_replace("line", "^" + _BOM, "").alias("header"))
        .dropDuplicates(["file_name"])
    )
    names = headers.select(
        "file_name", F.posexplode(_parse_fields(F.col("header"), width)).alias("pos", "name")
    ).where(F.col("name").isNotNull())

    def best(candidates: tuple[str, ...], prefix: str) -> DataFrame:
        prio = F.array_position(F.array(*[F.lit(c) for c in candidates]), F.lower("name"))
        ranked = names.where(prio > 0).select(
            "file_name", F.struct(prio.alias("p"), (-F.col("pos")).alias("q"),
                                  F.col("name"), F.col("pos")).alias("s")
        )
        return ranked.groupBy("file_name").agg(F.min("s").alias("s")).select(
            "file_name",
            F.col("s.name").alias(f"{prefix}_header"),
            F.col("s.pos").alias(f"{prefix}_pos"),
        )

    out = (
        headers.select("file_name")
        .join(best(CODE_HEADERS, "code"), "file_name", "left")
        .join(best(LABEL_HEADERS, "label"), "file_name", "left")
    )
    return out.withColumn(
        "usable", F.col("code_header").isNotNull() & F.col("label_header").isNotNull()
    )


def labels_from_lines(lines: DataFrame) -> DataFrame:
    """One ``(file_name, qpv_code, nom_qpv)`` per file and distinct non-null
    code, with the smallest non-null label; unusable files give no rows."""
    width = _header_width(lines)
    resolution = label_header_resolution(lines, width).where("usable").select(
        "file_name", "code_pos", "label_pos"
    )
    data = lines.where(F.col("line_no") > 1).join(
        bounded_broadcast(resolution), "file_name", "inner"
    )
    fields = _parse_fields(F.col("line"), width)
    pairs = data.select(
        "file_name",
        F.element_at(fields, F.col("code_pos") + 1).alias("qpv_code"),
        F.element_at(fields, F.col("label_pos") + 1).alias("nom_qpv"),
    )
    return smallest_per_key(pairs, ["file_name", "qpv_code"], "nom_qpv", drop_null_keys=True)


def labels_for_file(lines: DataFrame, file_name: str) -> DataFrame | None:
    """Labels of one file of a raw-lines table, or None when it is unusable
    or absent, so that lookups fall back to the code."""
    one = lines.where(F.col("file_name") == file_name)
    usable = label_header_resolution(one).where("usable").limit(1).count() > 0
    if not usable:
        return None
    return labels_from_lines(one).select("qpv_code", "nom_qpv")


# Read schema for GeoJSON zone files; geometry is not read.
GEOJSON_LABEL_SCHEMA = T.StructType([
    T.StructField("features", T.ArrayType(T.StructType([
        T.StructField("type", T.StringType()),
        T.StructField("properties", T.StructType([
            T.StructField("code_qp", T.StringType()),
            T.StructField("lib_qp", T.StringType()),
        ])),
    ]))),
])


def read_geojson_features(spark: SparkSession, path: str) -> DataFrame:
    """Features of GeoJSON FeatureCollection files, one row per feature,
    with their properties and no geometry. Each file is parsed by one task."""
    doc = spark.read.schema(GEOJSON_LABEL_SCHEMA).option("multiLine", True).json(path)
    return doc.select(F.explode("features").alias("f")).select(
        F.col("f.type").alias("type"), F.col("f.properties").alias("properties")
    )


def labels_from_features(features: DataFrame) -> DataFrame:
    """One label per non-null ``properties.code_qp``: the smallest non-null
    ``properties.lib_qp`` in code-point order, null if none."""
    pairs = features.select(
        F.col("properties.code_qp").alias("qpv_code"),
        F.col("properties.lib_qp").alias("nom_qpv"),
    )
    return smallest_per_key(pairs, "qpv_code", "nom_qpv", drop_null_keys=True)

"""Releases, replaced exports and erasure, on rows made up for the tests."""

import datetime as dt
import glob

from pyspark.sql import functions as F

from etabflow.plans import attempts
from etabflow.plans import export as ex
from etabflow.plans import register as reg
from etabflow.plans import releases as rel
from etabflow.session import HadoopFS
from etabflow.sources import labels as lab
from tests.helpers import rows, spark_rows

RUN_AT = dt.datetime(2026, 1, 1, 9, 30)
STORE_SCHEMA = "departement string, siret string, n int"


def _register(spark, *sites):
    """Published rows with a department, a siret, a town and an age; other columns are null."""
    given = spark.createDataFrame(list(sites), "departement string, siret string, ville string, age_entreprise double")
    empty = spark.createDataFrame([], "departement string, " + reg.PUBLISHED_SCHEMA)
    return given.unionByName(empty, allowMissingColumns=True).select(*empty.columns)


def test_release_changes(spark):
    same = ("78", "1", "PARIS", 1.0)
    before = _register(spark, same, same, ("78", "2", None, 0.0), ("78", "3", "A", 1.0), ("78", "4", "A", 1.0), ("01", "5", "A", 1.0))
    after = _register(spark, same, ("78", "2", None, -0.0), ("78", "3", None, 2.0), ("92", "4", "A", 1.0), ("01", "5", "A", 1.0), ("01", "5", "B", 1.0))
    assert spark_rows(rel.release_changes(before, after)) == rows(
        ("78", "3", "changed", ["age_entreprise", "ville"]),
        ("78", "4", "removed", []),
        ("92", "4", "added", []),
        ("01", "5", "changed", ["ville"]),
    )
    assert rel.release_changes(after, after).count() == 0


def _stored_sirets(spark, path):
    files = glob.glob(f"{path}/attempt=*/**/*.parquet", recursive=True)
    return {row.siret for row in spark.read.parquet(*files).select("siret").collect()}


def test_erasure_rewrites_only_departments_with_erased_sites(spark, tmp_path):
    stored = [("01", "a", 1), ("01", "a", 1), ("2A", "b", 2), ("2A", "c", 3), ("78", "d", 4), (None, "e", 5), (None, "f", 6)]
    path = str(tmp_path / "store")
    ex.resumable_department_export(spark.createDataFrame(stored, STORE_SCHEMA), path)
    fs = HadoopFS(spark, path)
    before = ex.current_departments(fs, path)
    erased = spark.createDataFrame([("b",), ("b",), ("d",), ("e",), ("unknown",)], "siret string")
    for _ in range(2):
        assert ex.erase_sites(spark, path, erased, STORE_SCHEMA) == []
        left = ex.read_department_export(spark, path, STORE_SCHEMA)
        assert spark_rows(left) == rows(("01", "a", 1), ("01", "a", 1), ("2A", "c", 3), (None, "f", 6))
        assert _stored_sirets(spark, path) == {"a", "c", "f"}
        assert ex.current_departments(fs, path)["01"] == before["01"]


def test_erasure_names_the_folders_of_other_processes(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "store")
    ex.resumable_department_export(spark.createDataFrame([("01", "a", 1), ("01", "b", 2)], STORE_SCHEMA), path)
    replaced = ex.current_departments(HadoopFS(spark, path), path)["01"]
    monkeypatch.setattr(attempts, "_made_here", set())
    erased = spark.createDataFrame([("a",)], "siret string")
    assert ex.erase_sites(spark, path, erased, STORE_SCHEMA) == [replaced]
    assert glob.glob(f"{replaced}/*.parquet")
    assert spark_rows(ex.read_department_export(spark, path, STORE_SCHEMA)) == rows(("01", "b", 2))


def test_a_later_export_takes_the_place_of_an_earlier_one(spark, tmp_path):
    output = str(tmp_path)
    assert ex.current_export(spark, output, "78", RUN_AT) is None
    # A run that stopped after its first format.
    folder = attempts.new_attempt(HadoopFS(spark, output), f"{output}/{ex.base_name('78', RUN_AT)}")
    spark.range(3).write.parquet(f"{folder}/half.parquet")
    assert ex.current_export(spark, output, "78", RUN_AT) is None
    for values in ([("a", None), ("b", "")], [("c", "é;\n\"")], [("c", "é;\n\"")]):
        ex.replaceable_export(spark.createDataFrame(values, "siret string, ville string"), output, "78", RUN_AT)
        paths = ex.current_export(spark, output, "78", RUN_AT)
        both = ex.read_both_formats(spark, paths, "siret string, ville string")
        assert spark_rows(both) == rows(*[(f, *v) for f in ("parquet", "csv") for v in values])


def test_restricted_sites(spark):
    sites = spark.createDataFrame(
        [("1", "a", "P"), ("2", "a", "O"), ("3", "b", None), ("4", "c", "p"), ("5", "none", "O")],
        "siret string, siren string, statutDiffusionEtablissement string",
    )
    units = spark.createDataFrame(
        [("a", "O"), ("b", "O"), ("b", "P"), ("b", "P"), ("c", None)], "siren string, statutDiffusionUniteLegale string"
    )
    assert {r.siret for r in rel.restricted_sites(sites, units).collect()} == {"1", "3"}


def test_labels_pass_through_the_label_csv_unchanged(spark, tmp_path):
    labels = [("1", 'a, "b"'), ("2", ""), ("3", None), ("4", " é \n x\r\ny "), ("5", "\\"), ("6", "tab\t"), ("7", '"'), ("8", "a\rb"), ("9", "\\\"")]
    df = spark.createDataFrame(labels, "qpv_code string, nom_qpv string")
    lab.write_label_csv(df, str(tmp_path / "labels.csv"))
    back = lab.read_label_csv(spark, str(tmp_path / "labels.csv"))
    assert {r.qpv_code: r.nom_qpv for r in back.select(F.col("qpv_code"), "nom_qpv").collect()} == dict(labels)


def test_departments_with_suspicious_drops_keep_their_release(spark, tmp_path):
    def release(**sites):
        rows = [(d.strip("_"), f"{d}{i}", i < zoned) for d, (count, zoned) in sites.items() for i in range(count)]
        return spark.createDataFrame([(d or None, s, z) for d, s, z in rows], "departement string, siret string, is_qpv boolean")

    schema, path = "departement string, siret string, is_qpv boolean", str(tmp_path / "register")
    ex.resumable_department_export(release(_01=(20, 0), _02=(20, 0), _03=(40, 10), _04=(3, 0), _=(5, 0)), path)
    new = release(_01=(19, 0), _02=(18, 0), _03=(60, 9), _05=(1, 1), _=(6, 0))
    for run in "ab":
        got = rel.publish_guarded(new, path, str(tmp_path / run), schema)
        counts = {(r.departement, r.release): r["count"] for r in got.groupBy("departement", "release").count().collect()}
        assert counts == {
            ("01", "new"): 19, ("02", "previous"): 20, ("03", "previous"): 40, ("04", "previous"): 3, ("05", "new"): 1, (None, "new"): 6,
        }
    gate = {r.departement: tuple(r)[1:] for r in spark.read.parquet(str(tmp_path / "a" / "gate")).collect()}
    assert gate["03"] == (40, 10, 60, 9, True) and gate["01"] == (20, 0, 19, 0, False)
    assert ex.read_by_department(spark, str(tmp_path / "a" / "release"), schema).where("departement = '02'").count() == 18


def test_register_comes_clustered_by_department(spark, tmp_path):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    before = {k: spark.conf.get(k) for k in settings}
    sites = spark.range(300).select(
        F.format_string("%05d", "id").alias("siret"),
        F.lit("u").alias("siren"),
        F.concat(F.element_at(F.array(F.lit("01"), F.lit("78"), F.lit("97")), (F.col("id") % 3 + 1).cast("int")), F.lit("100")).alias("codePostalEtablissement"),
        F.lit(False).alias("etablissementSiege"),
        *[F.lit(None).cast("string").alias(c) for c in reg.ESTABLISHMENT_COLUMNS[4:]],
    )
    units = spark.createDataFrame([("u", "NAME", None, None)], ", ".join(f"{c} string" for c in reg.LEGAL_UNIT_COLUMNS))
    geo = sites.select(
        "siret", F.lit("2154").alias("epsg"), F.lit("Q").alias("plg_qp24"), F.lit("1").alias("qualite_qp24"),
        F.lit("11").alias("qualite_xy"), F.col("codePostalEtablissement").alias("plg_code_commune"),
    )
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        register = reg.department_register(sites, units, geo, None, as_of=RUN_AT.date())
        ex.write_by_department(register, str(tmp_path / "out"), clustered=True)
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    found = ex.read_by_department(spark, str(tmp_path / "out"), "departement string, " + reg.PUBLISHED_SCHEMA)
    assert found.where("is_qpv").groupBy("departement").count().sort("departement").collect() == [("01", 100), ("78", 100), ("971", 100)]
    assert len(glob.glob(f"{tmp_path}/out/*/*.parquet")) == 3


def test_release_changes_gather_rows_once(spark):
    register = _register(spark, ("78", "1", "PARIS", 1.0))
    plan = rel.release_changes(register, register)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("partial_collect_set") == 1

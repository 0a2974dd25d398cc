"""Byte-level checks of the spreadsheet CSV sink and the label readers.

Names and labels below are made up for the test.
"""

import glob
import os

from pyspark.sql import functions as F

from etabflow.sources import labels as lab
from etabflow.sources.files import read_excel_csv, write_excel_csv

SCHEMA = "a string, b string, d date, x double, f boolean"


def _frame(spark):
    return spark.createDataFrame(
        [("a;b", 'x"y', None, 1.5, True), ("", " pad ", None, None, None), ("line\nbreak", "é", None, -0.0, False)],
        SCHEMA,
    ).withColumn("d", F.to_date(F.lit("2020-01-31")))


def test_excel_csv_bytes(spark, tmp_path):
    path = str(tmp_path / "out.csv")
    write_excel_csv(_frame(spark).repartition(2), path)
    parts = sorted(glob.glob(os.path.join(path, "*.csv")))
    assert parts
    for p in parts:
        data = open(p, "rb").read()
        assert data.startswith(b"\xef\xbb\xbfa;b;d;x;f\n")
    text = b"".join(open(p, "rb").read() for p in parts).decode("utf-8")
    assert '"a;b";"x""y";2020-01-31;1.5;true' in text
    assert '""; pad ;2020-01-31;;' in text
    assert '"line\nbreak";é;' in text


def test_excel_csv_round_trip_is_lossless(spark, tmp_path):
    path = str(tmp_path / "rt.csv")
    df = _frame(spark)
    write_excel_csv(df, path)
    back = read_excel_csv(spark, path, SCHEMA)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_empty_result_still_has_header(spark, tmp_path):
    path = str(tmp_path / "empty.csv")
    write_excel_csv(spark.createDataFrame([], SCHEMA), path, single_file=True)
    parts = glob.glob(os.path.join(path, "*.csv"))
    assert len(parts) == 1
    assert open(parts[0], "rb").read() == b"\xef\xbb\xbfa;b;d;x;f\n"


def _lines(spark, files):
    rows = []
    for name, lines in files.items():
        rows += [(name, i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


FILES = {
    "bom.csv": ["\ufeffcode_qp,lib_qp", 'Q1,"Les Prés, nord"', "Q1,Autre", "Q2,", 'Q3,""', ",orphan", "Q1,Autre"],
    "upper.csv": ["COD_VAR,LIB_VAR", 'Q9,"dit ""X"""'],
    "semi.csv": ["code_qp;lib_qp", "Q1;A"],
    "extra.csv": ["insee,lib_qp,x,code_qp", "78,Nom,1,Q5"],
    "nolabel.csv": ["code_qp,nom", "Q1,A"],
    "clash.csv": ["Code_QP,CODE_QP,lib_qp", "A,B,L"],
}


def test_header_resolution(spark):
    got = {r["file_name"]: tuple(r)[1:] for r in lab.label_header_resolution(_lines(spark, FILES)).collect()}
    assert got["bom.csv"][0] == "code_qp" and got["bom.csv"][2] == "lib_qp"
    assert got["upper.csv"][0] == "COD_VAR"
    assert got["semi.csv"][0] is None and got["semi.csv"][-1] is False
    assert got["extra.csv"][0] == "code_qp" and got["extra.csv"][2] == "lib_qp"
    assert got["nolabel.csv"][-1] is False
    assert got["clash.csv"][0] == "CODE_QP"


def test_labels_from_lines(spark):
    out = lab.labels_from_lines(_lines(spark, FILES))
    got = {(r["file_name"], r["qpv_code"]): r["nom_qpv"] for r in out.collect()}
    assert got[("bom.csv", "Q1")] == "Autre"
    assert got[("bom.csv", "Q2")] is None
    assert got[("bom.csv", "Q3")] == ""
    assert got[("upper.csv", "Q9")] == 'dit "X"'
    assert got[("extra.csv", "Q5")] == "Nom"
    assert got[("clash.csv", "B")] == "L"
    assert not any(f in ("semi.csv", "nolabel.csv") for f, _ in got)
    assert len(got) == 6


def test_read_label_csv_file(spark, tmp_path):
    p = tmp_path / "labels.csv"
    p.write_text('\ufeffCOD_VAR,LIB_VAR\nQ1,"a,b"\nQ1,z\nQ2,""\nQ3,\n', encoding="utf-8")
    out = lab.read_label_csv(spark, str(p))
    got = {r["qpv_code"]: r["nom_qpv"] for r in out.collect()}
    assert got == {"Q1": "a,b", "Q2": "", "Q3": None}


def test_read_label_csv_unusable_or_missing(spark, tmp_path):
    semi = tmp_path / "semi.csv"
    semi.write_text("code_qp;lib_qp\nQ1;A\n", encoding="utf-8")
    empty = tmp_path / "empty.csv"
    empty.write_text("", encoding="utf-8")
    assert lab.read_label_csv(spark, str(semi)) is None
    assert lab.read_label_csv(spark, str(empty)) is None
    assert lab.read_label_csv(spark, str(tmp_path / "absent.csv")) is None


def test_geojson_labels(spark, tmp_path):
    p = tmp_path / "zones.geojson"
    p.write_text(
        '{"type": "FeatureCollection", "features": ['
        '{"type": "Feature", "properties": {"code_qp": "Q1", "lib_qp": "b"}, "geometry": null},'
        '{"type": "Feature", "properties": {"code_qp": "Q1", "lib_qp": "B"}, "geometry": null},'
        '{"type": "Feature", "properties": {"code_qp": null, "lib_qp": "x"}, "geometry": null}]}',
        encoding="utf-8",
    )
    out = lab.labels_from_features(lab.read_geojson_features(spark, str(p)))
    assert [tuple(r) for r in out.collect()] == [("Q1", "B")]

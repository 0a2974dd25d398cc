import datetime as dt
import glob
import json
import os

from etabflow.__main__ import main
from etabflow.plans import attempts
from etabflow.plans import export as ex
from etabflow.plans import register as reg
from etabflow.sources.labels import read_label_csv


def test_publish_command(spark, small_dir, tmp_path, capsys):
    out = str(tmp_path / "out")
    assert main(["publish", "--input", small_dir, "--output", out, "--department", "78",
                 "--as-of", "2026-01-01", "--single-csv-file"]) == 0
    printed = capsys.readouterr().out.split()
    parquet, csv = printed[-2], printed[-1]
    assert os.path.basename(parquet).startswith("sourcing_78_")
    df = spark.read.parquet(parquet)
    assert df.columns == reg.PUBLISHED_COLUMNS
    assert len(glob.glob(os.path.join(csv, "*.csv"))) == 1


def test_publish_with_label_file(spark, small_dir, tmp_path, capsys):
    # A made-up label file with an alternative header spelling.
    labels = tmp_path / "labels.csv"
    labels.write_text("COD_VAR,LIB_VAR\nHZ,Hors zone\n", encoding="utf-8")
    out = str(tmp_path / "out2")
    assert main(["publish", "--input", small_dir, "--output", out, "--labels", str(labels),
                 "--as-of", "2026-01-01"]) == 0
    parquet = capsys.readouterr().out.split()[-2]
    assert "sourcing_FRANCE_" in parquet
    rows = spark.read.parquet(parquet).where("qpv_code = 'HZ'").select("nom_qpv").distinct().collect()
    assert [r[0] for r in rows] == ["Hors zone"]


def test_all_projections_counts_overseas_geolocations(spark, small_dir, tmp_path, capsys):
    out = str(tmp_path / "out3")
    assert main(["publish", "--input", small_dir, "--output", out, "--as-of", "2026-01-01",
                 "--all-projections"]) == 0
    everywhere = spark.read.parquet(capsys.readouterr().out.split()[-2])
    out = str(tmp_path / "out4")
    assert main(["publish", "--input", small_dir, "--output", out, "--as-of", "2026-01-01"]) == 0
    mainland = spark.read.parquet(capsys.readouterr().out.split()[-2])
    with_zone = lambda df: df.where("qpv_code IS NOT NULL").count()
    assert everywhere.count() >= mainland.count()
    assert with_zone(everywhere) > with_zone(mainland)


def test_publish_in_place_of_an_earlier_export(spark, small_dir, tmp_path, capsys, monkeypatch):
    out = str(tmp_path / "replaced")
    command = ["publish", "--input", small_dir, "--output", out, "--as-of", "2026-01-01", "--run-at", "2026-01-01T09:30", "--replace"]
    folders = []
    for department in ("78", "78", "75"):
        monkeypatch.setattr(attempts, "_made_here", set())  # as if each run were a process of its own
        assert main([*command, "--department", department]) == 0
        said = capsys.readouterr()
        folders.append(said.out.split()[-2].rsplit("/", 1)[0])
        left = [line.removeprefix("no longer read: ") for line in said.err.splitlines() if line.startswith("no longer read: ")]
        assert left == (folders[:1] if len(folders) == 2 else [])
    current = ex.current_export(spark, out, "78", dt.datetime(2026, 1, 1, 9, 30))
    assert current.parquet.startswith(folders[1]) and spark.read.parquet(current.parquet).count() > 0


def test_labels_command(spark, tmp_path, capsys):
    # Made-up zones: a name with a comma, a repeated code, a missing code.
    zones = [("QP1", "Nord, Est"), ("QP2", "B"), ("QP2", "A"), (None, "C")]
    features = [{"type": "Feature", "properties": {"code_qp": c, "lib_qp": n}, "geometry": None} for c, n in zones]
    source = tmp_path / "zones.geojson"
    source.write_text(json.dumps({"type": "FeatureCollection", "features": features}, indent=1), encoding="utf-8")
    target = str(tmp_path / "labels.csv")
    assert main(["labels", "--geojson", str(source), "--output", target]) == 0
    assert capsys.readouterr().out.split()[-1] == target
    assert sorted(map(tuple, read_label_csv(spark, target).collect())) == [("QP1", "Nord, Est"), ("QP2", "A")]

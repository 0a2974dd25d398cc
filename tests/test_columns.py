"""Schema operators on small frames made up for the test."""

import pytest

from etabflow.operators import columns as cols


def test_conform_takes_the_first_spelling_present(spark):
    df = spark.createDataFrame([(1, 2)], "SIRET int, Epsg int")
    out, found = cols.conform(df, {"siret": ("siret", "SIRET"), "epsg": ("EPSG", "epsg")})
    assert found == {"siret": "SIRET", "epsg": None}
    assert out.collect() == [("1", None)]


def test_tidy_renames_drops_and_reorders(spark):
    df = spark.createDataFrame([(1, 2, 3, 4, 5)], "date_fermeture int, extra int, x int, siren int, Y int")
    out = cols.tidy(df, {"date_fermeture": "dateFermeture"}, ["x", "y"], ["siren", "dateFermeture", "absent"])
    assert out.columns == ["siren", "dateFermeture", "extra", "Y"]


def test_case_clash_rejected(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int").toDF("x", "X")
    with pytest.raises(ValueError, match="differ only in case"):
        cols.tidy(df, {}, ["x"], [])


def test_pad_missing(spark):
    df = spark.createDataFrame([(1,)], "a int")
    out = cols.pad_missing(df, {"a": "string", "b": "boolean"})
    assert out.dtypes == [("a", "int"), ("b", "boolean")]

"""Jobs on shared addresses and misspelt names, on rows made up for the tests."""

import datetime as dt
import random

from pyspark.sql import functions as F

from etabflow.plans import addresses as adr
from etabflow.plans.matching import match_prospects
from tests.helpers import rows, spark_rows

SITES = (
    "siret string, siren string, numeroVoieEtablissement string, indiceRepetitionEtablissement string, "
    "typeVoieEtablissement string, libelleVoieEtablissement string, codePostalEtablissement string, "
    "activitePrincipaleEtablissement string, dateCreationEtablissement string, dateDebut string, "
    "etatAdministratifEtablissement string"
)


def _site(siret, siren="u", street="MAIN", activity="A", created=None, start=None, state="A"):
    return (siret, siren, "1", None, "RUE", street, "78000", activity, created, start, state)


def test_zone_status_comes_from_most_sites_at_the_address(spark):
    sites = spark.createDataFrame(
        [_site(s) for s in ("x", "a", "b", "c", "d")]
        + [_site("lone", street="OTHER"), _site("nowhere", street=None), _site("out", street="HZ"), _site("h", street="HZ")],
        SITES,
    )
    geo = spark.createDataFrame(
        [("a", "2154", "Q2"), ("a", "2154", "Q2"), ("a", "2154", "Q1"), ("b", "2154", "Q2"), ("c", "2154", "Q1"),
         ("d", "2154", ""), ("d", "4471", "Q3"), ("h", "2154", "HZ")],
        "siret string, epsg string, plg_qp24 string",
    )
    assert spark_rows(adr.zone_status_recovery(sites, geo)) == rows(
        ("x", "Q1", True, 3, 2),
        ("out", "HZ", False, 1, 1),
        ("lone", None, None, 0, 0),
        ("nowhere", None, None, 0, 0),
    )


def test_successions_match_a_search_of_all_pairs(spark):
    draw = random.Random(5)
    day = dt.date(2020, 1, 1)

    def date():
        return str(day + dt.timedelta(days=draw.randrange(500)))

    sites = [
        _site(f"{i:04d}", f"u{draw.randrange(6)}", draw.choice(["MAIN", "OTHER"]), draw.choice(["A", "B", None]),
              draw.choice([date(), date(), None]), date(), draw.choice("AF"))
        for i in range(300)
    ]
    want = []
    for siret, siren, *_, street, _, activity, _, closed, state in sites:
        found = [
            (o[8], o[0]) for o in sites
            if state == "F" and activity and o[1] != siren and o[5] == street and o[7] == activity and o[8]
            and 0 <= (dt.date.fromisoformat(o[8]) - dt.date.fromisoformat(closed)).days <= 90
        ]
        if found:
            want.append((siret, closed, min(found)[1], min(found)[0]))
    assert len(want) > 50
    assert spark_rows(adr.site_successions(spark.createDataFrame(sites, SITES))) == rows(*want)


def test_prospects_are_found_with_one_wrong_character(spark):
    names = {"u1": "Café Müller", "u2": "CAFE MILLE", "u3": "É", "u4": "", "u5": None, "u6": "Café Müller"}
    units = spark.createDataFrame(
        [(k, v, None, None) for k, v in names.items()],
        "siren string, denominationUniteLegale string, nomUniteLegale string, prenomUsuelUniteLegale string",
    )
    sites = spark.createDataFrame([_site(f"s{u}", u) for u in names if u != "u6"] + [_site("s6", "u6", state="F")], SITES)
    prospects = {
        "cafe muller": "u1", "cafe mller": "u1", "afe muller": "u1", "CAFÉ MULLERS": "u1", "cafe nuller": "u1",
        "cafe mile": "u2", "": "u3", "cafe": None, "muller": None, None: None,
    }
    entries = spark.createDataFrame(
        [(name, "78000") for name in prospects] * 2 + [("cafe muller", "75001"), ("cafe muller", None)],
        "typed_name string, code_postal string",
    )
    assert spark_rows(match_prospects(entries, sites, units)) == rows(
        *[(name, "78000", unit) for name, unit in prospects.items()] * 2,
        ("cafe muller", "75001", None), ("cafe muller", None, None),
    )


def test_variants_of_names_are_not_broadcast(spark):
    units = spark.range(300).select(
        F.format_string("u%d", "id").alias("siren"),
        F.concat(F.lit("A RATHER LONG NAME "), F.md5(F.col("id").cast("string"))).alias("denominationUniteLegale"),
        F.lit(None).cast("string").alias("nomUniteLegale"),
        F.lit(None).cast("string").alias("prenomUsuelUniteLegale"),
    )
    sites = spark.createDataFrame([_site(f"s{i}", f"u{i}") for i in range(300)], SITES)
    entries = units.select(
        F.expr("substring(denominationUniteLegale, 2)").alias("typed_name"), F.lit("78000").alias("code_postal"), "siren"
    )
    found = match_prospects(entries, sites, units)
    assert all(row.siren == row.matched_siren for row in found.collect())
    joins = [
        line for line in found._jdf.queryExecution().executedPlan().toString().splitlines()
        if "Join" in line and "variant" in line
    ]
    assert joins and not any("Broadcast" in line for line in joins), joins

"""A legal unit owning most sites: adaptive execution splits it in the join.

All rows are made up for the test; thresholds are lowered so that the small
input counts as skewed.
"""

import datetime as dt

from pyspark.sql import functions as F

from etabflow.plans import register as reg

SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1KB",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "8",
}


def test_hot_legal_unit_is_split(spark):
    before = {k: spark.conf.get(k, None) for k in SETTINGS}
    for k, v in SETTINGS.items():
        spark.conf.set(k, v)
    try:
        sites = spark.range(6000).select(
            F.when(F.col("id") < 4000, F.lit("HOT")).otherwise(
                F.format_string("U%04d", F.col("id") % 200)
            ).alias("siren"),
            F.format_string("S%06d", F.col("id")).alias("siret"),
            F.lit(False).alias("etablissementSiege"),
            F.lit("78000").alias("codePostalEtablissement"),
            F.lit("VILLE").alias("libelleCommuneEtablissement"),
            F.lit("1").alias("numeroVoieEtablissement"),
            F.lit("RUE").alias("libelleVoieEtablissement"),
            F.lit("2020-01-01").alias("dateCreationEtablissement"),
            F.lit(None).cast("string").alias("dateDebut"),
            F.lit("A").alias("etatAdministratifEtablissement"),
        )
        units = spark.range(200).select(
            F.format_string("U%04d", F.col("id")).alias("siren"),
            F.lit("NAME").alias("denominationUniteLegale"),
            F.lit(None).cast("string").alias("nomUniteLegale"),
            F.lit(None).cast("string").alias("prenomUsuelUniteLegale"),
        ).union(spark.createDataFrame([("HOT", "HOT NAME", None, None)], units_schema()))
        geo = spark.createDataFrame([], "siret string, epsg string, plg_qp24 string, "
                                        "qualite_qp24 string, qualite_xy string, plg_code_commune string")
        out = reg.published_register(sites, units, geo, None, department="78", as_of=dt.date(2026, 1, 1))
        counts = out.groupBy("raison_sociale").count()
        rows = counts.collect()
        assert {r[0]: r[1] for r in rows} == {"HOT NAME": 4000, "NAME": 2000}
        plan = counts._jdf.queryExecution().executedPlan().toString()
        assert "skew=true" in plan, plan
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def units_schema():
    return ("siren string, denominationUniteLegale string, nomUniteLegale string, "
            "prenomUsuelUniteLegale string")

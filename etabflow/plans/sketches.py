"""Approximate aggregates and repeatable sampling of the register.

* distinct legal units per department: HyperLogLog++ (``approx_count_distinct``),
  a fixed-size sketch merged across tasks;
* age quantiles per department: Greenwald-Khanna summaries
  (``percentile_approx``), merged across tasks;
* heavy-hitter communes: exact partial counts followed by a top-k that keeps
  only k rows per task (``orderBy().limit()`` plans as a per-task top-k);
* stratified sample: each row is kept by a hash of the seed, its content and
  its copy number, so the sample is repeatable whatever the partitioning.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from etabflow import functions as fx
from etabflow.plans import register as reg
from etabflow.plans.reports import establishment_ages


def approx_distinct_legal_units(establishments: DataFrame, rsd: float = 0.01) -> DataFrame:
    active = establishments.where(fx.is_active("etatAdministratifEtablissement")).select(
        fx.department_of_postcode("codePostalEtablissement").alias("departement"), "siren"
    )
    return active.groupBy("departement").agg(
        F.approx_count_distinct("siren", rsd=rsd).cast("bigint").alias("legal_units_estimate")
    )


def approx_age_quantiles(
    establishments: DataFrame, as_of: _dt.date, accuracy: int = 10_000
) -> DataFrame:
    ages = establishment_ages(establishments, as_of).where(F.col("age").isNotNull())
    q = F.percentile_approx("age", [0.5, 0.9], accuracy)
    return ages.groupBy("departement").agg(q.alias("q")).select(
        "departement", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")
    )


def top_communes(establishments: DataFrame, k: int = 20) -> DataFrame:
    """The k communes with the most active sites (counts are exact)."""
    active = establishments.where(
        fx.is_active("etatAdministratifEtablissement") & F.col("codeCommuneEtablissement").isNotNull()
    )
    counts = active.groupBy("codeCommuneEtablissement").agg(
        F.count(F.lit(1)).alias("sites_estimate")
    )
    return counts.orderBy(F.col("sites_estimate").desc(), "codeCommuneEtablissement").limit(k)


# Copies of one row are expanded in chunks of this size; larger groups are
# spread over several tasks before expansion.
_COPY_CHUNK = 10_000
_HASH_SCALE = 1_000_000


def _drawn(fraction: float, seed: int, *content: Column | str) -> Column:
    """True for this share of all contents, always the same ones for a seed."""
    draw = F.pmod(F.xxhash64(F.lit(seed), *content), F.lit(_HASH_SCALE))
    return draw < F.lit(int(round(fraction * _HASH_SCALE)))


def stratified_sample(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    Identical rows are first counted (a partial aggregate); the i-th copy of
    a row is kept when ``hash(seed, row, i)`` falls under the fraction, so the
    result depends only on the input and the seed. Groups of more than
    ``_COPY_CHUNK`` copies are cut into chunks that are redistributed before
    expansion, so no task expands a very large group alone. Strata need no
    special handling: each row's draw is independent of every other row.
    """
    cols = df.columns
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_c"))
    chunk = F.lit(_COPY_CHUNK)
    small = counted.where(F.col("_c") <= chunk).withColumn("_lo", F.lit(0).cast("bigint"))
    big = (
        counted.where(F.col("_c") > chunk)
        .withColumn("_k", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("_c") - 1) / chunk))))
        .withColumn("_k", F.col("_k").cast("bigint"))
        .repartition(F.xxhash64(*cols, "_k"))
        .withColumn("_lo", F.col("_k") * chunk)
        .withColumn("_c", F.least(F.col("_c"), F.col("_lo") + chunk))
        .drop("_k")
    )
    ranges = small.unionByName(big)
    copies = ranges.withColumn(
        "_i", F.explode(F.sequence(F.col("_lo"), F.col("_c") - 1))
    )
    return copies.where(_drawn(fraction, seed, *cols, F.col("_i"))).select(*cols)


def register_sample(
    establishments: DataFrame,
    legal_units: DataFrame,
    geolocations: DataFrame,
    labels: DataFrame | None,
    as_of: _dt.date,
    fraction: float,
    seed: int,
) -> DataFrame:
    """A sample of the national published register, each row kept independently
    with probability ``fraction``.

    The register has a row for each geolocation of a site, and one for each site
    without any. These are drawn first, so that names and labels are looked up
    for the drawn rows only.
    """
    counted, resolved = reg.counted_geolocations(geolocations, None)
    published = ["siret", "EPSG", "PLG_QP24", "QUALITE_QP24", "QUALITE_XY"]
    counted = counted.select(*[c for c in published if resolved.get(c)])
    drawn = stratified_sample(counted, fraction, seed)
    located = establishments.join(drawn.select("siret").distinct(), "siret", "left_semi")
    elsewhere = establishments.where(_drawn(fraction, seed, "siret")).join(counted.select("siret"), "siret", "left_anti")
    parts = [
        reg.published_register(sites, legal_units, geo, labels, as_of=as_of)
        for sites, geo in ((located, drawn), (elsewhere, counted.where(F.lit(False))))
    ]
    return parts[0].unionByName(parts[1])

"""What changed between two releases of the register, and who may not be in one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from etabflow.plans import attempts
from etabflow.plans import export as ex
from etabflow.plans.register import PUBLISHED_COLUMNS
from etabflow.session import HadoopFS
from etabflow.sources.files import write_parquet

# The publication status that hides a site or a legal unit.
RESTRICTED = "P"


def _value_set(rows: Column, column: str) -> Column:
    return F.sort_array(F.array_distinct(rows[column]))


def release_changes(previous: DataFrame, new: DataFrame) -> DataFrame:
    """Sites whose rows differ between two department releases.

    One row per department and site that was added, removed or changed, with
    the columns whose values differ. Row order and copies don't matter. Copies
    are dropped before the shuffle, so what is gathered per site is no more
    than its different rows.
    """
    # Adding zero makes a negative zero equal to zero.
    age = (F.col("age_entreprise") + F.lit(0.0)).alias("age_entreprise")
    compared = [c for c in PUBLISHED_COLUMNS if c != "siret"]
    row = F.struct(*[age if c == "age_entreprise" else F.col(c) for c in compared])
    both = previous.withColumn("is_new", F.lit(False)).unionByName(new.withColumn("is_new", F.lit(True)))
    sites = both.groupBy("departement", "siret").agg(
        F.collect_set(F.struct("is_new", row.alias("row"))).alias("rows")
    )

    def rows_of(release: Column) -> Column:
        return F.sort_array(F.transform(F.filter("rows", lambda r: r["is_new"] == release), lambda r: r["row"]))

    sites = sites.select(
        "departement", "siret", rows_of(F.lit(False)).alias("before"), rows_of(F.lit(True)).alias("after")
    )
    before, after = F.col("before"), F.col("after")
    differing = [
        F.when(_value_set(before, c) != _value_set(after, c), F.lit(c)) for c in sorted(compared)
    ]
    change = F.when(F.size("before") == 0, "added").when(F.size("after") == 0, "removed").otherwise("changed")
    return sites.where(before != after).select(
        "departement",
        "siret",
        change.alias("change"),
        F.when(change == "changed", F.array_compact(F.array(*differing)))
        .otherwise(F.array().cast("array<string>"))
        .alias("changed_columns"),
    )


def restricted_sites(establishments: DataFrame, legal_units: DataFrame) -> DataFrame:
    """Sirets that may not be published: the site's own status says so, or that
    of any row of its legal unit."""
    own = establishments.where(F.col("statutDiffusionEtablissement") == RESTRICTED)
    owners = legal_units.where(F.col("statutDiffusionUniteLegale") == RESTRICTED).select("siren")
    return own.select("siret").unionByName(establishments.join(owners, "siren", "left_semi").select("siret"))


# --- releases behind a safety gate ----------------------------------------------

#: A department keeps its previous release if a count falls below this percentage.
LEAST_PERCENT = 95
_COUNTS = {"sites": "siret", "zone_sites": "CASE WHEN is_qpv THEN siret END"}


def _same_department(a: str, b: str) -> Column:
    return F.col(a).eqNullSafe(F.col(b))


def department_gate(previous: DataFrame, release: DataFrame) -> DataFrame:
    """Per department of the previous release, its distinct sites and distinct
    sites in a priority zone in both releases, and whether it is ``held`` back:
    one of the two counts falls by more than a twentieth."""

    def counts(rows: DataFrame, prefix: str) -> DataFrame:
        distinct = [F.count_distinct(F.expr(site)).alias(f"{prefix}_{name}") for name, site in _COUNTS.items()]
        return rows.groupBy(F.col("departement").alias(f"{prefix}_departement")).agg(*distinct)

    old, new = counts(previous, "previous"), counts(release, "new")
    both = old.join(new, _same_department("previous_departement", "new_departement"), "left").drop("new_departement")
    both = both.fillna(0, [f"new_{name}" for name in _COUNTS])
    falls = [F.col(f"new_{name}") * 100 < F.col(f"previous_{name}") * LEAST_PERCENT for name in _COUNTS]
    return both.withColumnRenamed("previous_departement", "departement").withColumn("held", falls[0] | falls[1])


def publish_guarded(
    release: DataFrame, path: str, inspection_dir: str, schema: str, clustered: bool = False
) -> DataFrame:
    """Publish ``release`` in the department export at ``path``, except for
    departments whose figures drop suspiciously: they keep what they have.

    All accepted departments are replaced at once, when the new attempt is
    complete; readers never see a part of it. The whole release stays under
    ``inspection_dir/release`` and the counts of :func:`department_gate` under
    ``inspection_dir/gate``. Returns the export read back with ``release``, which
    says 'new' or 'previous' for each row. Publishing the same again changes nothing.
    ``clustered`` says that ``release`` comes clustered by department.
    """
    spark = release.sparkSession
    ex.write_by_department(release, f"{inspection_dir}/release", clustered=clustered)
    release = ex.read_by_department(spark, f"{inspection_dir}/release", schema)
    write_parquet(department_gate(ex.read_department_export(spark, path, schema), release), f"{inspection_dir}/gate")
    held = F.broadcast(spark.read.parquet(f"{inspection_dir}/gate").where("held").select(F.col("departement").alias("held")))

    fs = HadoopFS(spark, path)
    attempt = attempts.new_attempt(fs, path)
    # The files just written hold one department each.
    accepted = release.join(held, _same_department("departement", "held"), "left_anti")
    ex.write_by_department(accepted, attempt, clustered=True)
    attempts.finish(fs, path, attempt)
    marked = held.withColumn("kept", F.lit("previous"))
    published = ex.read_department_export(spark, path, schema)
    columns = [c for c in published.columns if c != "departement"]
    return published.join(marked, _same_department("departement", "held"), "left").select(
        "departement", F.coalesce("kept", F.lit("new")).alias("release"), *columns
    )

"""Find legal units by a misspelt name and a postcode.

Two names that differ by one missing, extra or wrong character have a variant
in common: the name itself or the name without one of its characters. Names
are joined on hashes of these variants and the postcode, so only names that
nearly agree ever meet, however many share a postcode or a first word. A name
has about as many variants as characters, so only numbers stand for it there;
the names themselves are compared once two have met.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from etabflow import functions as fx
from etabflow.functions.text import without_case_and_accents
from etabflow.plans.register import legal_unit_names


def _variants(name: Column, postcode: Column) -> Column:
    """Distinct hashes of ``postcode`` with ``name`` and with ``name`` without
    each character."""
    shorter = F.transform(
        F.sequence(F.lit(1), F.greatest(F.char_length(name), F.lit(1))),
        lambda i: F.xxhash64(
            postcode, F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.char_length(name)))
        ),
    )
    return F.array_distinct(F.array_append(shorter, F.xxhash64(postcode, name)))


def active_names(establishments: DataFrame, legal_units: DataFrame) -> DataFrame:
    """``(siren, code_postal, raison_sociale)`` of every active site that has a
    postcode and whose legal unit has a name, with its ``siret``."""
    sites = establishments.where(fx.is_active("etatAdministratifEtablissement")).select(
        "siret", "siren", F.col("codePostalEtablissement").alias("code_postal")
    )
    names = legal_unit_names(legal_units).where("raison_sociale <> ''")
    return sites.where("code_postal IS NOT NULL").join(names, "siren")


def match_prospects(prospects: DataFrame, establishments: DataFrame, legal_units: DataFrame) -> DataFrame:
    """``prospects`` with ``matched_siren``, the legal unit that has an active
    site at ``code_postal`` and whose name is ``typed_name`` give or take one
    character, whatever the case and accents; null if there is none.

    The closest name wins, and the smallest siren among equal ones.
    """
    register = (
        active_names(establishments, legal_units)
        .groupBy("code_postal", "raison_sociale")
        .agg(F.min("siren").alias("siren"))
        .select("code_postal", "siren", without_case_and_accents("raison_sociale").alias("name"))
        .groupBy("code_postal", "name")
        .agg(F.min("siren").alias("siren"))
    )
    # With the siren in its number, a register row is the same wherever it is
    # used, and the register is put together once.
    register = register.withColumn("name_id", F.xxhash64("code_postal", "name", "siren"))
    typed = prospects.where("typed_name IS NOT NULL AND code_postal IS NOT NULL").select("typed_name", "code_postal").distinct()
    wanted = typed.withColumn("typed", without_case_and_accents("typed_name")).withColumn(
        "typed_id", F.xxhash64("code_postal", "typed_name")
    )
    postcode = F.col("code_postal")
    typed_variants = wanted.select("typed_id", F.explode(_variants(F.col("typed"), postcode)).alias("variant"))
    name_variants = register.select("name_id", F.explode(_variants(F.col("name"), postcode)).alias("variant"))
    # Spark sizes the variants as if they were the names, and would send them
    # all to every executor by way of the driver.
    met = typed_variants.join(name_variants.hint("merge"), "variant").select("typed_id", "name_id").distinct()
    near = (
        met.join(wanted, "typed_id")
        .join(register, ["name_id", "code_postal"])
        .withColumn("distance", F.levenshtein("typed", "name", 1))
        .where("distance >= 0")
    )
    # Grouping by the hash too leaves the join below free to split a name that
    # many entries repeat.
    best = near.groupBy("typed_name", "code_postal", F.hash("typed_name", "code_postal").alias("key_hash")).agg(
        F.min(F.struct("distance", "siren")).alias("best")
    )
    return prospects.join(best, ["typed_name", "code_postal"], "left").select(
        *prospects.columns, F.col("best.siren").alias("matched_siren")
    )

"""Learned scores on the register: closure risk and missing activity codes.

Closure risk is a Spark ML logistic regression over site and legal-unit
attributes. Every labelled site is scored by a model that did not see it:
sites are split into folds by a hash of their siret, and each fold is scored
by the model trained on the other folds.

Activity codes are imputed by the most frequent code among the other sites of
the same legal unit, else by the legal unit's own code, else by the most
frequent code of the same commune, else of the whole register;
``imputation_accuracy`` measures this on held-out sites whose code is known.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from etabflow import functions as fx
from etabflow.operators.relational import aggregate_for_join
from etabflow.plans.reports import age_band, zone_memberships
from etabflow.session import shared_dir

CATEGORICAL_FEATURES = [
    "age_band",
    "departement",
    "division",
    "tranche",
    "siege",
    "statut",
    "unit_state",
    "unit_category",
    "legal_form",
]
NUMERIC_FEATURES = ["age_years", "creation_year", "in_zone", "unit_age_years", "unit_sites_log"]


def closure_features(
    establishments: DataFrame,
    legal_units: DataFrame,
    geolocations: DataFrame,
    as_of: _dt.date,
) -> DataFrame:
    """Labelled sites (state 'A' or 'F' and a valid creation date) with their
    features. The state, period start and last-processing time are not used
    as features: they reveal the label."""
    created = fx.lenient_date("dateCreationEtablissement")
    sites = establishments.where(
        F.col("etatAdministratifEtablissement").isin("A", "F") & created.isNotNull()
    ).select(
        "siret",
        "siren",
        (F.col("etatAdministratifEtablissement") == "F").alias("closed"),
        fx.department_of_postcode("codePostalEtablissement").alias("departement"),
        F.substring("activitePrincipaleEtablissement", 1, 2).alias("division"),
        F.col("trancheEffectifsEtablissement").alias("tranche"),
        F.col("etablissementSiege").cast("string").alias("siege"),
        F.col("statutDiffusionEtablissement").alias("statut"),
        (F.datediff(F.lit(as_of), created) / F.lit(365.25)).alias("age_years"),
        F.year(created).cast("double").alias("creation_year"),
    )
    units = aggregate_for_join(
        legal_units,
        ["siren"],
        F.max(
            F.struct(
                "dateDernierTraitementUniteLegale",
                F.col("etatAdministratifUniteLegale").alias("unit_state"),
                F.col("categorieEntreprise").alias("unit_category"),
                F.substring("categorieJuridiqueUniteLegale", 1, 2).alias("legal_form"),
                fx.lenient_date("dateCreationUniteLegale").alias("unit_created"),
            )
        ).alias("u"),
    ).select(
        "siren",
        "u.unit_state",
        "u.unit_category",
        "u.legal_form",
        F.coalesce(F.datediff(F.lit(as_of), F.col("u.unit_created")) / F.lit(365.25), F.lit(0.0)).alias(
            "unit_age_years"
        ),
    )
    zoned = zone_memberships(geolocations).select("siret").distinct().withColumn("in_zone", F.lit(1.0))
    # Size of the legal unit's network, counted over all its sites.
    network = aggregate_for_join(
        establishments, ["siren"], F.log1p(F.count(F.lit(1)).cast("double")).alias("unit_sites_log")
    )
    out = (
        sites.join(units, "siren", "left")
        .join(network, "siren", "left")
        .join(zoned, "siret", "left")
        .withColumn("age_band", age_band(F.floor(F.col("age_years"))))
    )
    out = out.fillna({"in_zone": 0.0, "unit_age_years": 0.0, "unit_sites_log": 0.0})
    for c in CATEGORICAL_FEATURES:
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit("?")))
    return out


def _pipeline() -> Pipeline:
    idx = StringIndexer(
        inputCols=CATEGORICAL_FEATURES,
        outputCols=[f"{c}_i" for c in CATEGORICAL_FEATURES],
        handleInvalid="keep",
    )
    ohe = OneHotEncoder(
        inputCols=[f"{c}_i" for c in CATEGORICAL_FEATURES],
        outputCols=[f"{c}_v" for c in CATEGORICAL_FEATURES],
        handleInvalid="keep",
    )
    vec = VectorAssembler(
        inputCols=[f"{c}_v" for c in CATEGORICAL_FEATURES] + NUMERIC_FEATURES,
        outputCol="features",
    )
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=25, regParam=0.01)
    return Pipeline(stages=[idx, ohe, vec, lr])


def closure_scores(features: DataFrame, folds: int = 5) -> DataFrame:
    """Out-of-fold closure scores: ``(siret, closed, closure_score)``."""
    shared_dir(features.sparkSession)
    # The features are read once per fold for training and scoring; a
    # checkpoint in the shared folder computes their joins once.
    data = (
        features.withColumn("label", F.col("closed").cast("double"))
        .withColumn("_fold", F.pmod(F.xxhash64("siret"), F.lit(folds)))
        .checkpoint(eager=True)
    )
    scored = None
    for k in range(folds):
        model = _pipeline().fit(data.where(F.col("_fold") != k))
        part = model.transform(data.where(F.col("_fold") == k)).select(
            "siret", "closed", vector_to_array("probability")[1].alias("closure_score")
        )
        scored = part if scored is None else scored.unionByName(part)
    return scored


def roc_auc(scores: DataFrame, label: str = "closed", score: str = "closure_score") -> float:
    """Area under the ROC curve, computed distributed by Spark ML."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    data = scores.select(F.col(label).cast("double").alias("label"), F.col(score).alias("score"))
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="score", labelCol="label", metricName="areaUnderROC", numBins=0
    )
    return float(evaluator.evaluate(data))


def _mode(df: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """Most frequent ``value`` per ``key``; ties go to the smallest value."""
    counts = df.groupBy(key, value).agg(F.count(F.lit(1)).alias("_n"))
    best = aggregate_for_join(counts, [key], F.min(F.struct((-F.col("_n")).alias("n"), F.col(value))).alias("_b"))
    return best.select(key, F.col(f"_b.{value}").alias(name))


def impute_activity_codes(known: DataFrame, targets: DataFrame, legal_units: DataFrame) -> DataFrame:
    """Predict ``activitePrincipaleEtablissement`` for ``targets`` from the
    sites of ``known`` (both with siret, siren, codeCommuneEtablissement) and
    from ``activitePrincipaleUniteLegale`` of their legal units.
    Returns ``(siret, predicted_code, method)``."""
    code = "activitePrincipaleEtablissement"
    by_sites = _mode(known, "siren", code, "_sites")
    own = "activitePrincipaleUniteLegale"
    by_unit = _mode(legal_units.where(F.col(own).isNotNull()), "siren", own, "_unit")
    by_commune = _mode(known.where(F.col("codeCommuneEtablissement").isNotNull()),
                       "codeCommuneEtablissement", code, "_commune")
    # The register-wide most frequent code is a single value.
    top = _mode(known.withColumn("_all", F.lit(1)), "_all", code, "_overall").first()
    overall = F.lit(top["_overall"] if top else None).cast("string")
    t = (
        targets.select("siret", "siren", "codeCommuneEtablissement")
        .join(by_sites, "siren", "left")
        .join(by_unit, "siren", "left")
        .join(by_commune, "codeCommuneEtablissement", "left")
    )
    return t.select(
        "siret",
        F.coalesce("_sites", "_unit", "_commune", overall).alias("predicted_code"),
        F.when(F.col("_sites").isNotNull(), "sibling_sites")
        .when(F.col("_unit").isNotNull(), "legal_unit")
        .when(F.col("_commune").isNotNull(), "commune")
        .otherwise("register").alias("method"),
    )


def activity_code_imputation(establishments: DataFrame, legal_units: DataFrame) -> DataFrame:
    """Imputed codes for the establishments whose activity code is missing."""
    code = "activitePrincipaleEtablissement"
    cols = ["siret", "siren", "codeCommuneEtablissement", code]
    known = establishments.where(F.col(code).isNotNull()).select(*cols)
    targets = establishments.where(F.col(code).isNull()).select(*cols)
    return impute_activity_codes(known, targets, legal_units)


def imputation_accuracy(
    establishments: DataFrame, legal_units: DataFrame, holdout_share: float = 0.1
) -> DataFrame:
    """Share of held-out known codes predicted exactly, per method."""
    code = "activitePrincipaleEtablissement"
    cols = ["siret", "siren", "codeCommuneEtablissement", code]
    known = establishments.where(F.col(code).isNotNull()).select(*cols)
    held = F.pmod(F.xxhash64("siret"), F.lit(1000)) < int(holdout_share * 1000)
    train, test = known.where(~held), known.where(held)
    pred = impute_activity_codes(train, test, legal_units).join(test.select("siret", code), "siret")
    hit = (F.col("predicted_code") == F.col(code)).cast("double")
    return pred.groupBy("method").agg(F.count(F.lit(1)).alias("sites"), F.avg(hit).alias("accuracy"))

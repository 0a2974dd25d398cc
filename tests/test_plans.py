"""Plan shape of the published register: pushdown, pruning, broadcast, no Python."""

from etabflow import jobs


def _plan(df):
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def test_published_plan(spark, small_dir):
    df = jobs.build_published_register(spark, small_dir)
    plan = _plan(df)
    assert "StringStartsWith(codePostalEtablissement,78)" in plan
    assert "StringStartsWith(plg_code_commune,78)" in plan
    assert "EqualTo(epsg,2154)" in plan
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    # The geolocation scan reads only the columns it needs.
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    geo_schema = [line for line in schemas if "plg_qp24" in line]
    assert geo_schema and "x_longitude" not in geo_schema[0] and "distance_precision" not in geo_schema[0]


PYTHON_FREE = [
    "enriched_register",
    "department_overview",
    "zone_establishment_counts",
    "legal_unit_site_counts",
    "largest_networks",
    "domiciliation_hubs",
    "duplicate_geolocation_report",
    "establishment_upsert",
    "register_input_validation",
    "polygon_zone_audit",
    "postcode_commune_mismatch",
    "daily_change_counts",
]


def test_jobs_stay_in_the_jvm_and_aggregate_partially(spark, small_dir):
    for name in PYTHON_FREE:
        df = getattr(jobs, name)(spark, small_dir)
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name
        assert "MapInPandas" not in plan, name
        lines = [line.strip() for line in plan.splitlines()]
        finals = [ln for ln in lines if ln.startswith("Functions") and "partial_" in ln]
        aggregates = [ln for ln in lines if "Aggregate (" in ln and ln[0].isalpha()]
        if aggregates:
            assert finals, name


def test_department_filter_reaches_scans(spark, small_dir):
    plan = _plan(jobs.join_legal_units(spark, small_dir))
    assert "StringStartsWith(codePostalEtablissement,78)" in plan
    plan = _plan(jobs.commune_filter(spark, small_dir))
    assert "StringStartsWith(plg_code_commune,78)" in plan


def test_register_shuffle_count_without_automatic_broadcast(spark, small_dir):
    """As on large inputs: legal units aggregated (partial then final), the
    deduplicated names and the sites by siren (the names get their own
    exchange so a hot legal unit can be split), then sites and geolocations
    by siret, plus the small label aggregate that is broadcast. Six hash
    exchanges, no more."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for department in ("78", None):
            df = jobs.build_published_register(spark, small_dir, department=department)
            jvm = spark.sparkContext._jvm
            plan = jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(
                df._jdf.queryExecution(), "simple"
            )
            assert plan.count("Exchange hashpartitioning") == 6
            assert plan.count("BroadcastExchange") == 1
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)

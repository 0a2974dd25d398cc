"""Jobs without a single exact answer, checked against brute-force versions,
tolerances or held-out accuracy."""

import math
import random
import unicodedata
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from etabflow import functions as fx
from etabflow import jobs, tables
from etabflow.functions.text import normalize_legal_name
from etabflow.plans import models as ml
from etabflow.plans import sketches as sk


@pytest.fixture(scope="module")
def mid_dir(data_root):
    return f"{data_root}/sf0.01"


def _active_by_department(spark, base):
    etab = tables.read(spark, base, tables.ESTABLISHMENTS)
    return etab.where(fx.is_active("etatAdministratifEtablissement")).select(
        fx.department_of_postcode("codePostalEtablissement").alias("d"), "siren",
        "codeCommuneEtablissement",
    )


def test_approx_distinct_within_tolerance(spark, mid_dir):
    exact = {r["d"]: r["n"] for r in _active_by_department(spark, mid_dir).groupBy("d")
             .agg(F.countDistinct("siren").alias("n")).collect()}
    got = {r[0]: r[1] for r in jobs.approx_distinct_legal_units_by_department(spark, mid_dir).collect()}
    assert set(got) == set(exact)
    for d, n in exact.items():
        assert abs(got[d] - n) <= (5 if n < 100 else 0.05 * n), d


def test_approx_quantiles_within_bounds(spark, mid_dir):
    from etabflow.plans.reports import establishment_ages

    etab = tables.read(spark, mid_dir, tables.ESTABLISHMENTS)
    ages = defaultdict(list)
    for r in establishment_ages(etab, jobs.REFERENCE_DATE).where("age IS NOT NULL").collect():
        ages[r["departement"]].append(r["age"])
    got = {r[0]: (r[1], r[2]) for r in jobs.approx_age_quantiles_by_department(spark, mid_dir).collect()}
    assert set(got) == set(ages)

    def at(vals, q):
        pos = max(1, math.ceil(q * len(vals)))
        return vals[min(pos, len(vals)) - 1]

    for d, vals in ages.items():
        vals.sort()
        for q, v in zip((0.5, 0.9), got[d]):
            lo, hi = at(vals, max(q - 0.01, 0)), at(vals, min(q + 0.01, 1))
            assert lo <= v <= hi, (d, q)


def test_top_communes(spark, mid_dir):
    rows = _active_by_department(spark, mid_dir).where("codeCommuneEtablissement IS NOT NULL")
    exact = Counter(r[0] for r in rows.select("codeCommuneEtablissement").collect())
    total = sum(exact.values())
    got = {r[0]: r[1] for r in jobs.approx_top_communes(spark, mid_dir).collect()}
    assert len(got) <= 20
    for c, n in exact.items():
        if n > 0.02 * total:
            assert c in got
    for c, est in got.items():
        assert abs(est - exact[c]) <= 0.005 * total


def test_stratified_sample_is_repeatable_and_bounded(spark, mid_dir):
    a = jobs.stratified_register_sample(spark, mid_dir)
    b = jobs.stratified_register_sample(spark, mid_dir)
    ra, rb = Counter(map(tuple, a.collect())), Counter(map(tuple, b.collect()))
    assert ra == rb
    published = jobs.build_published_register(spark, mid_dir, department=None)
    source = Counter(map(tuple, published.collect()))
    for row, n in ra.items():
        assert source[row[1:]] >= n
    strata = Counter()
    for row, n in ra.items():
        strata[row[0]] += n
    sizes = Counter(r["d"] for r in published.select(fx.department_of_postcode("code_postal").alias("d")).collect())
    for d, n in sizes.items():
        k = strata.get(d, 0)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 2, d


def test_sample_of_many_copies(spark):
    # One made-up row repeated 25,000 times: its copies are drawn independently.
    df = spark.range(25_000).select(F.lit("same").alias("v"))
    n = sk.stratified_sample(df, 0.01, 7).count()
    assert abs(n - 250) <= 4 * math.sqrt(250) + 2
    assert sk.stratified_sample(df, 0.01, 7).count() == n


def test_name_collision_groups_brute_force(spark, mid_dir):
    names = jobs.dedupe_legal_units(spark, mid_dir).collect()
    groups = defaultdict(list)
    for r in names:
        key = normalize_legal_name(r["raison_sociale"])
        if key:
            groups[key].append(r["siren"])
    want = {(s, k, len(v)) for k, v in groups.items() if len(v) >= 2 for s in v}
    got = {tuple(r) for r in jobs.name_collision_groups(spark, mid_dir).collect()}
    assert got == want


def test_normalize_legal_name():
    # Made-up company names.
    assert normalize_legal_name("Café  des Arts, SARL") == "CAFE DES ARTS"
    assert normalize_legal_name("l'Étoile-du-Nord sas") == "L ETOILE DU NORD"
    assert normalize_legal_name("SA") is None
    assert normalize_legal_name(" -- ") is None
    assert normalize_legal_name("SAS SARL") == "SAS"
    assert normalize_legal_name(None) is None
    assert unicodedata.normalize("NFC", normalize_legal_name("ŒUVRE")) == "ŒUVRE"


def test_shared_address_components_brute_force(spark, data_root):
    base = f"{data_root}/sf0.01"
    from etabflow.plans.reports import active_address_keys

    edges = active_address_keys(tables.read(spark, base, tables.ESTABLISHMENTS)).collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = defaultdict(list)
    for r in edges:
        by_key[r["address_key"]].append(r["siren"])
        find(r["siren"])
    for sirens in by_key.values():
        for s in sirens[1:]:
            a, b = find(sirens[0]), find(s)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = defaultdict(set)
    for s in parent:
        comps[find(s)].add(s)
    want = {(s, min(c), len(c)) for c in comps.values() if len(c) >= 2 for s in c}
    got = {tuple(r) for r in jobs.shared_address_components(spark, base).collect()}
    assert got == want


def _inside(lon, lat, ring):
    inside = False
    n = len(ring)
    for i in range(n):
        (xi, yi), (xj, yj) = ring[i][:2], ring[(i + 1) % n][:2]
        if (yi > lat) != (yj > lat) and lon < (xj - xi) * (lat - yi) / (yj - yi) + xi:
            inside = not inside
    return inside


def test_polygon_audit_brute_force(spark, small_dir):
    feats = tables.read(spark, small_dir, tables.ZONE_FEATURES).where(
        "geometry IS NOT NULL AND properties.code_qp IS NOT NULL"
    ).select(F.col("properties.code_qp").alias("c"), F.col("geometry.coordinates")[0].alias("r")).collect()
    rings = [(r["c"], r["r"]) for r in feats if r["r"]]
    got = {(r[0], r[1], r[2], r[3]): (r[4], r[5]) for r in jobs.polygon_zone_audit(spark, small_dir).collect()}
    geo = tables.read(spark, small_dir, tables.GEOLOCATIONS).where(
        "x_longitude IS NOT NULL AND y_latitude IS NOT NULL"
    ).select("siret", "x_longitude", "y_latitude", "plg_qp24").distinct().collect()
    assert len(got) == len(geo)
    non_zone = {None, "", "CSZ", "HZ"}
    for p in geo:
        codes = [c for c, ring in rings if _inside(p["x_longitude"], p["y_latitude"], ring)]
        code = min(codes) if codes else None
        agrees = code == p["plg_qp24"] if code is not None else p["plg_qp24"] in non_zone
        assert got[tuple(p)] == (code, agrees)


def test_closure_model_beats_chance(spark, mid_dir):
    scores = jobs.closure_risk_model(spark, mid_dir)
    rows = scores.collect()
    assert all(0.0 <= r["closure_score"] <= 1.0 for r in rows)
    assert len({r["siret"] for r in rows}) == len(rows)
    assert ml.roc_auc(scores) >= 0.55


def test_activity_imputation_rules(spark):
    # Made-up sites and legal units: each missing code is found at another level.
    etab = spark.createDataFrame(
        [("1", "A", "C1", "10.1"), ("2", "A", "C1", "10.1"), ("3", "A", "C2", "20.2"),
         ("4", "A", "C2", None), ("5", "B", "C2", None), ("6", "D", "C9", None),
         ("7", "E", "C2", "20.2"), ("8", "F", "C2", None)],
        "siret string, siren string, codeCommuneEtablissement string, activitePrincipaleEtablissement string",
    )
    units = spark.createDataFrame(
        [("A", "99.9"), ("B", None), ("F", "30.3"), ("F", "30.3"), ("F", "40.4"), (None, "50.5")],
        "siren string, activitePrincipaleUniteLegale string",
    )
    predicted = ml.activity_code_imputation(etab, units).collect()
    assert sorted((r["siret"], r["predicted_code"], r["method"]) for r in predicted) == [
        ("4", "10.1", "sibling_sites"), ("5", "20.2", "commune"), ("6", "10.1", "register"), ("8", "30.3", "legal_unit")
    ]


def test_nearest_zone_matches_reference_within_tolerance(spark, small_dir):
    from etabflow import reference_sql as sql
    from tests.conftest import duck_for

    got = {(r[0], r[1], r[2]): (r[3], r[4]) for r in jobs.nearest_zone_distance(spark, small_dir).collect()}
    want = {(r[0], r[1], r[2]): (r[3], r[4]) for r in duck_for(small_dir).execute(sql.NEAREST_ZONE_DISTANCE).fetchall()}
    assert set(got) == set(want)
    for k, (code, dist) in want.items():
        assert got[k][0] == code
        assert math.isclose(got[k][1], dist, rel_tol=1e-9, abs_tol=1e-6)


def _features(spark, outlines):
    return spark.createDataFrame(
        [(i, (code,), (rings,)) for i, (code, rings) in enumerate(outlines)],
        "feature_id int, properties struct<code_qp: string>, geometry struct<coordinates: array<array<array<double>>>>",
    )

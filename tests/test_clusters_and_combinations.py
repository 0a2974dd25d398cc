"""Clusters and combinations against plain versions, on made-up sites."""

import itertools
import random
from collections import Counter

import pytest

from etabflow import jobs
from etabflow import reference_sql as sql
from etabflow.plans import clusters, combinations
from tests.conftest import duck_for


def _plain_clusters(sites, reach, enough):
    near = {s: [t for t, (x, y) in sites.items() if (x - sites[s][0]) ** 2 + (y - sites[s][1]) ** 2 <= reach**2] for s in sites}
    core = {s for s in sites if len(near[s]) >= enough}
    cluster = {}
    for s in sorted(core):
        open_ = [] if s in cluster else [s]
        while open_:
            t = open_.pop()
            if t not in cluster:
                cluster[t] = s
                open_ += [u for u in near[t] if u in core]
    for s in sites.keys() - core:
        if ids := [cluster[t] for t in near[s] if t in core]:
            cluster[s] = min(ids)
    sizes = Counter(cluster.values())
    return {(s, c, sizes[c], s in core) for s, c in cluster.items()}


@pytest.mark.parametrize("seed", range(3))
def test_clusters(spark, seed):
    draw = random.Random(seed)
    # Chains, a crowded point and scattered sites; one draw crosses zero.
    centres = [(draw.randrange(-3000, 6000), draw.randrange(-3000, 6000)) for _ in range(12)]
    sites = {}
    for i in range(600):
        x, y = draw.choice(centres)
        spread = draw.choice([0, 150, 700, 2500])
        sites[f"{draw.randrange(10**9):09d}{i:05d}"] = (x + draw.randint(-spread, spread), y + draw.randint(-spread, spread))
    table = spark.createDataFrame([(s, *p) for s, p in sites.items()], "siret string, x bigint, y bigint")
    got = {tuple(r) for r in clusters.dense_clusters(table).collect()}
    assert got == _plain_clusters(sites, 500, 10)


def test_sites_outside_zones(spark):
    sites = spark.createDataFrame([(s, "A") for s in "abcde"] + [("f", "F")], "siret string, etatAdministratifEtablissement string")
    rows = [("a", "2154", 5.9, 7.2, "HZ"), ("a", "2154", 5.1, 6.8, None), ("a", "2154", 1.0, None, "HZ"), ("b", "2154", 1.0, 1.0, "HZ"),
            ("b", "2154", None, None, "QN1M"), ("c", "2975", 1.0, 1.0, "HZ"), ("d", "2154", -0.5, 2.0, "HZ"), ("d", None, 0.0, 0.0, "QN1M"), ("f", "2154", 1.0, 1.0, "HZ")]
    geo = spark.createDataFrame(rows, "siret string, epsg string, x double, y double, plg_qp24 string")
    assert {tuple(r) for r in clusters.sites_outside_zones(sites, geo).collect()} == {("a", 5, 6), ("d", -1, 2)}


@pytest.mark.parametrize("data_set", ["sf0.01", "odd"])
def test_shared_legal_units(spark, data_root, data_set):
    base = f"{data_root}/{data_set}"
    exact = {r[:2]: r[2:] for r in duck_for(base).execute(sql.LEGAL_UNITS_IN_BOTH).fetchall()}
    got = {tuple(r)[:2]: r.shared_estimate for r in jobs.legal_units_in_both(spark, base).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - s) <= 0.08 * (s * u) ** 0.5 + 1 for k, (s, u) in exact.items())


def test_activity_bundles(spark):
    draw = random.Random(2)
    units = {f"u{i}": draw.sample(["10", "11", "20", "33", "47", "68"], draw.choice([1, 2, 2, 3, 4])) for i in range(300)}
    rows = [(u, f"{d}.1A", "A") for u, ds in units.items() for d in ds * 2] + [("u1", None, "A"), ("u2", "99.9Z", "F"), ("x", "98.1Z", "A")]
    table = spark.createDataFrame(rows, "siren string, activitePrincipaleEtablissement string, etatAdministratifEtablissement string")
    baskets = [set(ds) for ds in units.values() if len(ds) > 1]
    have = lambda items: sum(set(items) <= b for b in baskets)
    wanted = {}
    for size in (2, 3, 4):
        for items in itertools.combinations(["10", "11", "20", "33", "47", "68"], size):
            if have(items) >= 10:
                chance = 1.0
                for item in items:
                    chance *= have([item]) / len(baskets)
                wanted["+".join(items)] = (have(items), pytest.approx(have(items) / len(baskets) / chance))
    assert {r.bundle: (r.legal_units, r.lift) for r in combinations.activity_bundles(table).collect()} == wanted
    assert combinations.activity_bundles(table.limit(0)).count() == 0

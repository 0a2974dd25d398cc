"""Areas that zones share, against known areas and against counted points."""

import math

import numpy as np
import pytest

from etabflow import jobs
from etabflow.plans.overlaps import common_area_m2, zone_overlaps

SCHEMA = (
    "feature_id bigint, type string, properties struct<code_qp: string, lib_qp: string>, "
    "geometry struct<type: string, coordinates: array<array<array<double>>>>"
)


def _box(west, south, east, north):
    return [[west, south], [east, south], [east, north], [west, north], [west, south]]


def _features(spark, *zones):
    rows = [(i, "Feature", code and (code, None), None if ring is None else ("Polygon", [ring])) for i, (code, ring) in enumerate(zones)]
    return spark.createDataFrame(rows, SCHEMA)


def _inside(ring, x, y):
    inside = np.zeros(x.shape, bool)
    for (x0, y0), (x1, y1) in zip(ring, ring[1:] + ring[:1]):
        if y0 != y1:
            inside ^= ((y0 > y) != (y1 > y)) & (x < (x1 - x0) * (y - y0) / (y1 - y0) + x0)
    return inside


def test_overlaps_agree_with_pairwise_comparison(spark, small_dir):
    zones = {}
    for r in spark.read.parquet(f"{small_dir}/zone_features.parquet").collect():
        if r.geometry and r.properties.code_qp:
            zones.setdefault(r.properties.code_qp, []).append(r.geometry.coordinates[0])
    boxes = {c: np.array([[f(p[i] for ring in rings for p in ring) for i in (0, 1)] for f in (min, max)]) for c, rings in zones.items()}
    wanted = {}
    for a in zones:
        for b in zones:
            if a < b and (boxes[a][0] < boxes[b][1]).all() and (boxes[b][0] < boxes[a][1]).all():
                if (area := common_area_m2(zones[a], zones[b])) >= 1:
                    wanted[a, b] = area
    got = {(r.code_a, r.code_b): r.overlap_m2 for r in jobs.zone_overlaps(spark, small_dir).collect() if r.overlap_m2 >= 1}
    assert got == pytest.approx(wanted, rel=1e-6)

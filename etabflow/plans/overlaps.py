"""Priority zones whose outlines overlap, and by what area.

Zones that touch a common grid cell are found by an equi-join; only their
outlines are compared. Area is measured on a sphere, with edges straight in the
plane of longitude and latitude.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from etabflow.plans.zones import EARTH_RADIUS_M, zone_grid, zone_rings

# Tasks can measure areas where the package is not installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Zones that share a border only can seem to overlap by a rounding error.
SMALLEST_OVERLAP_M2 = 0.5

Ring = Sequence[Sequence[float]]


def _edges(rings: Sequence[Ring]) -> np.ndarray:
    """Columns x and y of the lower end, x and y of the upper end, and number of
    the ring, of all edges that are not level. Edges at unknown points are left out."""
    found = [np.empty((0, 5))]
    for number, ring in enumerate(rings):
        points = np.array([(np.nan, np.nan) if p is None else tuple(p[:2]) for p in ring], float).reshape(-1, 2)
        found.append(np.column_stack([points, np.roll(points, -1, axis=0), np.full(len(points), number)]))
    edges = np.concatenate(found)
    edges = edges[np.isfinite(edges).all(axis=1) & (edges[:, 1] != edges[:, 3])]
    falling = edges[:, 1] > edges[:, 3]
    edges[falling] = edges[falling][:, [2, 3, 0, 1, 4]]
    return edges


def _x_at(edges: np.ndarray, y: np.ndarray | float) -> np.ndarray:
    x0, y0, x1, y1, _ = edges.T
    return x0 + (x1 - x0) * ((y - y0) / (y1 - y0))


def _crossing_heights(edges: np.ndarray) -> list[np.ndarray]:
    """Where edges cross, one array per edge."""
    heights = []
    for i in range(len(edges) - 1):
        edge, others = edges[i : i + 1], edges[i + 1 :]
        low, high = np.maximum(edge[0, 1], others[:, 1]), np.minimum(edge[0, 3], others[:, 3])
        below, above = _x_at(edge, low) - _x_at(others, low), _x_at(edge, high) - _x_at(others, high)
        cross = (low < high) & (below * above < 0)
        heights.append((low + (high - low) * below / np.where(cross, below - above, 1))[cross])
    return heights


def common_area_m2(*zones: Sequence[Ring]) -> float:
    """The area that lies in every zone; a zone is the area inside at least one
    of its rings, by the even-odd rule.

    Between two neighbouring heights at which edges end or cross, edges keep
    their order from west to east, so the area is a row of strips.
    """
    edges = _edges([ring for zone in zones for ring in zone])
    ring_numbers = np.arange(sum(map(len, zones)))[:, None]
    first_rings = np.cumsum([0, *map(len, zones)])
    heights = np.unique(np.concatenate([edges[:, 1], edges[:, 3], *_crossing_heights(edges)]))
    total = 0.0
    for low, high in zip(heights, heights[1:]):
        across = edges[(edges[:, 1] <= low) & (edges[:, 3] >= high)]
        levels = np.array([low, (low + high) / 2, high])
        x = np.stack([_x_at(across, y) for y in levels])
        order = np.argsort(x[1], kind="stable")
        in_ring = np.cumsum(across[order, 4] == ring_numbers, axis=1) % 2 == 1
        in_all = np.all([in_ring[a:b].any(axis=0) for a, b in zip(first_rings, first_rings[1:])], axis=0)
        widths = (np.diff(x[:, order], axis=1) * in_all[:-1]).sum(axis=1)
        # Simpson's rule: parallels get shorter towards the poles.
        total += (high - low) / 6 * float(np.dot([1, 4, 1], widths * np.cos(np.radians(levels))))
    return total * np.radians(1) ** 2 * EARTH_RADIUS_M**2


@F.pandas_udf(T.DoubleType())
def _zone_area(rings: pd.Series) -> pd.Series:
    return pd.Series([common_area_m2(r) for r in rings], dtype=float)


@F.pandas_udf(T.DoubleType())
def _shared_area(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([common_area_m2(x, y) for x, y in zip(a, b)], dtype=float)


def zone_overlaps(features: DataFrame) -> DataFrame:
    """``(code_a, code_b, overlap_m2, share)`` for each two zones that share an
    area, ``code_a`` before ``code_b``; ``share`` is the part of the smaller zone.

    All features of a code form one zone, however often they repeat. Features
    without a code or an outline take no part.
    """
    rings = zone_rings(features)
    boxes = zone_grid(features).join(rings.select("feature_id", "code_qp"), "feature_id")
    a, b = boxes.alias("a"), boxes.alias("b")
    boxes_meet = F.expr(
        "a.gx = b.gx AND a.gy = b.gy AND a.code_qp < b.code_qp"
        " AND a.x0 < b.x1 AND b.x0 < a.x1 AND a.y0 < b.y1 AND b.y0 < a.y1"
    )
    pairs = a.join(b, boxes_meet).select(F.col("a.code_qp").alias("code_a"), F.col("b.code_qp").alias("code_b")).distinct()
    zones = rings.groupBy("code_qp").agg(F.collect_set("ring").alias("rings")).withColumn("area", _zone_area("rings"))
    measured = (
        pairs.join(zones.toDF("code_a", "rings_a", "area_a"), "code_a")
        .join(zones.toDF("code_b", "rings_b", "area_b"), "code_b")
        .withColumn("overlap_m2", _shared_area("rings_a", "rings_b"))
    )
    share = F.col("overlap_m2") / F.least("area_a", "area_b")
    return measured.where(F.col("overlap_m2") >= SMALLEST_OVERLAP_M2).select("code_a", "code_b", "overlap_m2", share.alias("share"))

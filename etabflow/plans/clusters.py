"""Dense groups of sites, whatever their shape.

A site is a core site if enough sites lie within reach of it; core sites within
reach of each other share a cluster, and other sites join a core site's. Sites
are sorted into square cells so small that any two sites of a cell are within
reach. All core sites of a cell therefore share a cluster, and a cell with enough
sites consists of core sites only. So only sites of thinly settled cells are
compared with their surroundings, and two cells only along their edges: a cell
keeps the first and last core site of each row and column of metres.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from etabflow import functions as fx
from etabflow.operators.graph import link_components
from etabflow.operators.relational import aggregate_for_join
from etabflow.plans.reports import METROPOLITAN_EPSG
from etabflow.session import shared_dir

REACH_M = 500
CORE_SITES = 10


def sites_outside_zones(establishments: DataFrame, geolocations: DataFrame) -> DataFrame:
    """``(siret, x, y)`` of active mainland sites in no priority zone, in whole metres.

    Of several positions, the one with the smallest x counts, then the smallest y.
    """
    floor = lambda c: F.floor(c).cast("bigint").alias(c)
    places = geolocations.where(F.col("epsg") == METROPOLITAN_EPSG).groupBy("siret").agg(
        F.max(fx.has_zone_code("plg_qp24")).alias("zoned"),
        F.min(F.when(F.col("x").isNotNull() & F.col("y").isNotNull(), F.struct(floor("x"), floor("y")))).alias("place"),
    )
    active = establishments.where(fx.is_active("etatAdministratifEtablissement")).select("siret")
    return active.join(places.where("NOT zoned AND place IS NOT NULL"), "siret").select("siret", "place.x", "place.y")


def _offsets(side: int, reach: int) -> list[tuple[int, int]]:
    """Cells that may hold a site within reach of one in cell (0, 0)."""
    far = range(-(reach // side + 1), reach // side + 2)
    gap = lambda cells: max(0, (abs(cells) - 1) * side + 1) if cells else 0
    return [(i, j) for i, j in itertools.product(far, far) if gap(i) ** 2 + gap(j) ** 2 <= reach**2]


def _near(points: DataFrame, others: DataFrame, offsets: list[tuple[int, int]], reach: int) -> DataFrame:
    """Pairs of a point and one of ``others`` (with columns named o_...) within reach."""
    around = F.explode(F.array(*[F.struct((F.col("cx") + i).alias("o_cx"), (F.col("cy") + j).alias("o_cy")) for i, j in offsets]))
    asked = points.withColumn("around", around).select("*", "around.*").drop("around")
    answers = others.select(*[F.col(c).alias(f"o_{c}") for c in others.columns])
    dx, dy = F.col("x") - F.col("o_x"), F.col("y") - F.col("o_y")
    return asked.join(answers, ["o_cx", "o_cy"]).where(dx * dx + dy * dy <= reach * reach)


def dense_clusters(sites: DataFrame, reach: int = REACH_M, enough: int = CORE_SITES) -> DataFrame:
    """Clusters of ``sites`` (siret, and x and y in whole metres).

    One row per site in a cluster: ``cluster_id``, the smallest siret of its core
    sites; ``cluster_size``, all its sites; ``is_core``. A site within reach of
    several clusters but in none joins the one with the smallest id. Sites at the
    same point are compared once.
    """
    shared_dir(sites.sparkSession)
    side = int(reach / 2**0.5)
    offsets = _offsets(side, reach)
    cell = [F.floor(F.col(c) / side).cast("bigint").alias(f"c{c}") for c in "xy"]
    points = sites.groupBy("x", "y").agg(F.count(F.lit(1)).alias("sites"), F.min("siret").alias("first")).select("*", *cell)
    totals = aggregate_for_join(points, ["cx", "cy"], F.sum("sites").alias("in_cell"))
    points = points.join(totals, ["cx", "cy"]).checkpoint()

    thin = points.where(F.col("in_cell") < enough)
    crowded = _near(thin, points, offsets, reach).groupBy("x", "y").agg(F.sum("o_sites").alias("near")).where(F.col("near") >= enough)
    core = points.where(F.col("in_cell") >= enough).unionByName(thin.join(crowded.select("x", "y"), ["x", "y"], "left_semi"))
    core = core.select("cx", "cy", "x", "y", "first").checkpoint()

    rows = core.groupBy("cx", "cy", "y").agg(F.array(F.min("x"), F.max("x")).alias("xs")).select("cx", "cy", F.explode("xs").alias("x"), "y")
    columns = core.groupBy("cx", "cy", "x").agg(F.array(F.min("y"), F.max("y")).alias("ys")).select("cx", "cy", "x", F.explode("ys").alias("y"))
    edges = rows.unionByName(columns).distinct()
    name = lambda prefix: F.struct(F.col(f"{prefix}cx").alias("cx"), F.col(f"{prefix}cy").alias("cy"))
    touching = _near(edges, edges, [o for o in offsets if o > (0, 0)], reach)
    linked = link_components(touching.select(name("").alias("a"), name("o_").alias("b")).distinct())
    cells = core.groupBy("cx", "cy").agg(F.min("first").alias("first")).withColumn("node", name(""))
    cells = cells.join(linked, "node", "left").withColumn("component", F.coalesce("component", "node")).checkpoint()
    ids = aggregate_for_join(cells, ["component"], F.min("first").alias("cluster_id"))
    cells = cells.join(ids, "component").select("cx", "cy", "cluster_id")

    core = core.join(cells, ["cx", "cy"]).select("cx", "cy", "x", "y", "cluster_id").checkpoint()
    others = thin.join(core, ["x", "y"], "left_anti")
    joined = _near(others, core, offsets, reach).groupBy("x", "y").agg(F.min("o_cluster_id").alias("cluster_id"))
    placed = core.select("x", "y", "cluster_id", F.lit(True).alias("is_core")).unionByName(joined.withColumn("is_core", F.lit(False)))
    members = sites.join(placed, ["x", "y"]).checkpoint()
    sizes = aggregate_for_join(members, ["cluster_id"], F.count(F.lit(1)).alias("cluster_size"))
    return members.join(sizes, "cluster_id").select("siret", "cluster_id", "cluster_size", "is_core")

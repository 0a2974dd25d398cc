"""Restartable streaming jobs and exports.

The change feed is split into several files by arrival time (a test-made
layout) so that the streams see several micro-batches and a restart.
"""

import glob
import os
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from etabflow import jobs, tables
from etabflow.plans import changes as chg
from etabflow.plans import export as ex
from etabflow.plans import register as reg
from etabflow.streaming import changes as st
from tests.helpers import spark_rows


@pytest.fixture(scope="module")
def feed_parts(spark, data_root, tmp_path_factory):
    """The sf0.01 feed written as six files in arrival order, plus the stock."""
    base = f"{data_root}/sf0.01"
    feed = tables.read(spark, base, tables.ESTABLISHMENT_CHANGES)
    ordered = feed.withColumn("_part", F.ntile(6).over(Window.orderBy("received_at", "change_id")))
    root = tmp_path_factory.mktemp("feed")
    paths = []
    for i in range(1, 7):
        p = str(root / f"part{i}")
        ordered.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(p)
        paths.append(glob.glob(os.path.join(p, "*.parquet"))[0])
    return base, feed, paths


def _stage(paths, upto, folder):
    os.makedirs(folder, exist_ok=True)
    for i, p in enumerate(paths[:upto]):
        dst = os.path.join(folder, f"part{i:02d}.parquet")
        if not os.path.exists(dst):
            os.link(p, dst)


def test_site_state_survives_restart(spark, feed_parts, tmp_path):
    base, feed, paths = feed_parts
    src, ck, sink = str(tmp_path / "src"), str(tmp_path / "ck"), str(tmp_path / "sink")
    _stage(paths, 3, src)
    st.run_site_state(st.read_feed(spark, src, max_files_per_trigger=1), ck, sink)
    _stage(paths, 6, src)
    st.run_site_state(st.read_feed(spark, src, max_files_per_trigger=1), ck, sink)
    st.run_site_state(st.read_feed(spark, src, max_files_per_trigger=1), ck, sink)
    got = st.read_site_state(spark, sink)
    want = chg.latest_per_site(
        feed, ["change_kind", "etatAdministratifEtablissement", "codePostalEtablissement", "dateDebut"]
    ).select(*got.columns)
    assert spark_rows(got) == spark_rows(want)


def test_active_counts_survive_restart(spark, feed_parts, tmp_path):
    base, feed, paths = feed_parts
    stock = tables.read(spark, base, tables.ESTABLISHMENTS)
    src, ck, sink = str(tmp_path / "src"), str(tmp_path / "ck"), str(tmp_path / "sink")
    _stage(paths, 2, src)
    st.run_site_state(st.read_feed(spark, src, max_files_per_trigger=1), ck, sink)
    _stage(paths, 6, src)
    st.run_site_state(st.read_feed(spark, src, max_files_per_trigger=2), ck, sink)
    got = st.read_active_counts(spark, stock, sink)
    merged = chg.upsert_establishments(stock, feed)
    from etabflow import functions as fx

    want = (
        merged.where(F.col("etatAdministratifEtablissement") == "A")
        .groupBy(fx.department_of_postcode("codePostalEtablissement").alias("departement"))
        .agg(F.count(F.lit(1)).alias("active_sites"))
    )
    assert spark_rows(got) == spark_rows(want)


def test_windowed_counts_within_allowed_range(spark, feed_parts, tmp_path):
    base, feed, paths = feed_parts
    src, ck, sink = str(tmp_path / "src"), str(tmp_path / "ck"), str(tmp_path / "sink")
    _stage(paths, 6, src)
    st.run_windowed_counts(st.read_feed(spark, src, max_files_per_trigger=1), ck, sink)
    got = {(r["window_start"], r["change_kind"]): r["messages"] for r in st.read_windowed_counts(spark, sink).collect()}
    msgs = chg.dedupe_feed(feed).withColumn("ws", F.date_trunc("day", "changed_at"))
    on_time = msgs.where(
        F.col("received_at") <= F.col("ws") + F.expr("INTERVAL 3 DAYS")
    )
    upper = {(r[0], r[1]): r[2] for r in msgs.groupBy("ws", "change_kind").count().collect()}
    lower = {(r[0], r[1]): r[2] for r in on_time.groupBy("ws", "change_kind").count().collect()}
    for key, n in lower.items():
        assert lower[key] <= got.get(key, 0) <= upper[key], key
    for key, n in got.items():
        assert n <= upper[key]


def test_late_quarantine_and_alerts_once_across_restart(spark, feed_parts, tmp_path):
    base, feed, paths = feed_parts
    src = str(tmp_path / "src")
    _stage(paths, 4, src)
    ck, sink = str(tmp_path / "ck"), str(tmp_path / "sink")
    st.run_late_quarantine(st.read_feed(spark, src, max_files_per_trigger=1), ck, sink)
    _stage(paths, 6, src)
    st.run_late_quarantine(st.read_feed(spark, src, max_files_per_trigger=1), ck, sink)
    got = st.read_quarantine(spark, sink)
    late = chg.dedupe_feed(feed).where(
        F.unix_micros("received_at") - F.unix_micros("changed_at") > 86_400_000_000
    )
    assert Counter(r[0] for r in got.collect()) == Counter(r["change_id"] for r in late.collect())
    on_time = st.read_on_time(spark, sink)
    assert on_time.select("change_id").distinct().count() + late.count() == chg.dedupe_feed(feed).count()


def test_no_message_is_lost_when_the_oldest_file_comes_last(spark, feed_parts, tmp_path):
    _, feed, paths = feed_parts
    src = str(tmp_path / "src")
    sites = feed.select("siret").distinct().selectExpr("siret", "'QN1' qpv_code", "'Zone' nom_qpv")
    for part in (5, 3, 0):
        os.makedirs(src, exist_ok=True)
        os.link(paths[part], f"{src}/delivery{part}.parquet")
        for run, name in ((st.run_late_quarantine, "late"), (st.run_closure_alerts, "alerts")):
            stream = st.read_feed(spark, src, max_files_per_trigger=1)
            extra = () if name == "late" else (sites,)
            run(stream, *extra, str(tmp_path / f"{name}-checkpoint"), str(tmp_path / name))
    sent = chg.dedupe_feed(spark.read.schema(feed.schema).parquet(*[paths[i] for i in (5, 3, 0)]))
    routed = [st.read_quarantine(spark, str(tmp_path / "late")), st.read_on_time(spark, str(tmp_path / "late"))]
    got = Counter(r[0] for part in routed for r in part.select("change_id").collect())
    assert got == Counter(r.change_id for r in sent.select("change_id").collect())
    closures = sent.where("etatAdministratifEtablissement = 'F'").select("change_id").collect()
    alerts = st.read_alerts(spark, str(tmp_path / "alerts")).select("change_id").collect()
    assert Counter(r[0] for r in alerts) == Counter(r[0] for r in closures)


def test_resumable_export_after_stops(spark, data_root, tmp_path):
    base = f"{data_root}/sf0.001"
    etab, ul, geo, labels = jobs.register_inputs(spark, base)
    df = reg.department_register(etab, ul, geo, labels, as_of=jobs.REFERENCE_DATE)
    path, schema = str(tmp_path / "export"), "departement string, " + reg.PUBLISHED_SCHEMA
    finished = []

    class Stop(Exception):
        pass

    def stop(group):
        finished.extend(group)
        raise Stop()

    with pytest.raises(Stop):
        ex.resumable_department_export(df, path, group_size=40, on_group_done=stop)
    partial = ex.read_department_export(spark, path, schema)
    assert {r[0] for r in partial.select("departement").distinct().collect()} == set(finished)
    # A stop while the next group was being written leaves an unrecorded folder.
    ex.write_by_department(df.where("departement = '78'"), f"{path}/attempt=00000099-stopped")
    second = ex.resumable_department_export(df, path, group_size=40)
    assert len(finished) == 40 and set(second).isdisjoint(finished)
    assert ex.resumable_department_export(df, path) == []
    assert spark_rows(ex.read_department_export(spark, path, schema)) == spark_rows(df)


def test_resumable_export_keeps_rows_without_department(spark, tmp_path):
    # Made-up rows: null and empty text share a partition.
    schema = "departement string, n int"
    df = spark.createDataFrame([(None, 1), ("", 2), ("01", 3), ("2A", 4)], schema)
    path = str(tmp_path / "export")
    assert len(ex.resumable_department_export(df, path, group_size=1)) == 3
    assert ex.resumable_department_export(df, path, group_size=1) == []
    rows = ex.read_department_export(spark, path, schema).collect()
    assert sorted((r.n, r.departement) for r in rows) == [(1, None), (2, None), (3, "01"), (4, "2A")]


def test_dual_export_outputs_agree(spark, data_root, tmp_path):
    base = f"{data_root}/sf0.001"
    df = jobs.build_published_register(spark, base)
    import datetime as dt

    paths = ex.export(df, str(tmp_path), None, dt.datetime(2026, 1, 1, 9, 30))
    assert paths.base_name == "sourcing_FRANCE_20260101_0930"
    pq = spark.read.parquet(paths.parquet)
    from etabflow.sources.files import read_excel_csv

    csv = read_excel_csv(spark, paths.csv, reg.PUBLISHED_SCHEMA)
    assert spark_rows(pq) == spark_rows(csv) == spark_rows(df)
    assert pq.columns == reg.PUBLISHED_COLUMNS
    codecs = {f.rsplit(".", 2)[-2] for f in os.listdir(paths.parquet) if f.endswith(".parquet")}
    assert codecs == {"snappy"}


def test_lateness_boundary(spark, tmp_path):
    # Made-up messages around the 24-hour boundary.
    import datetime as dt

    base = dt.datetime(2026, 12, 1, 0, 0, 0)
    rows = [
        (1, "s1", base, base + dt.timedelta(hours=24)),
        (2, "s2", base, base + dt.timedelta(hours=24, microseconds=500_000)),
        (3, "s3", base, base + dt.timedelta(days=3, seconds=7)),
        (3, "s3", base, base + dt.timedelta(days=3, seconds=7)),
    ]
    feed = spark.createDataFrame(rows, "change_id bigint, siret string, changed_at timestamp, received_at timestamp")
    for c in ["siren", "change_kind", "codePostalEtablissement", "libelleCommuneEtablissement",
              "codeCommuneEtablissement", "numeroVoieEtablissement", "libelleVoieEtablissement",
              "dateCreationEtablissement", "dateDebut", "etatAdministratifEtablissement",
              "activitePrincipaleEtablissement"]:
        feed = feed.withColumn(c, F.lit(None).cast("string"))
    feed = feed.withColumn("etablissementSiege", F.lit(None).cast("boolean"))
    src = str(tmp_path / "src")
    feed.select(*[f.split()[0] for f in st.FEED_SCHEMA.split(", ")]).write.parquet(src)
    sink, ck = str(tmp_path / "sink"), str(tmp_path / "ck")
    st.run_late_quarantine(st.read_feed(spark, src), ck, sink)
    got = sorted(tuple(r) for r in st.read_quarantine(spark, sink).select("change_id", "lateness_seconds").collect())
    assert got == [(2, 86400), (3, 3 * 86400 + 7)]


def test_upsert_is_idempotent(spark, data_root):
    base = f"{data_root}/sf0.01"
    stock = tables.read(spark, base, tables.ESTABLISHMENTS)
    feed = tables.read(spark, base, tables.ESTABLISHMENT_CHANGES)
    once = chg.upsert_establishments(stock, feed)
    twice = chg.upsert_establishments(once, feed)
    assert once.columns == stock.columns
    assert spark_rows(once) == spark_rows(twice)
    assert once.count() == once.select("siret").distinct().count()


def test_replayed_batch_is_read_once(spark, tmp_path):
    sink = str(tmp_path / "sink")
    writer = st._batch_writer(sink)
    batch = spark.createDataFrame([("s1", 1)], "siret string, n int")
    writer(batch, 0)
    writer(batch, 0)  # the same batch again, as after a stop before the offset commit
    writer(spark.createDataFrame([("s2", 2)], "siret string, n int"), 1)
    rows = sorted(tuple(r) for r in st._read_batches(spark, sink, "siret string, n int").collect())
    assert rows == [("s1", 1), ("s2", 2)]
    assert len(st.committed_attempts(spark, sink)) == 2


def test_continuous_trigger_then_stop(spark, feed_parts, tmp_path):
    base, feed, paths = feed_parts
    src, ck, sink = str(tmp_path / "src"), str(tmp_path / "ck"), str(tmp_path / "sink")
    _stage(paths, 6, src)
    q = st.run_site_state(st.read_feed(spark, src), ck, sink, every="1 second")
    try:
        q.processAllAvailable()
    finally:
        q.stop()
    got = st.read_site_state(spark, sink)
    want = chg.latest_per_site(
        feed, ["change_kind", "etatAdministratifEtablissement", "codePostalEtablissement", "dateDebut"]
    ).select(*got.columns)
    assert spark_rows(got) == spark_rows(want)

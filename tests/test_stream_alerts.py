"""Alerts that need two messages, on feeds made up for the tests that arrive in
several files, with a restart in between."""

import datetime as dt

import duckdb

from etabflow import jobs
from etabflow import reference_sql as sql
from etabflow.streaming import changes as st
from tests.conftest import duck_for
from tests.helpers import duck_rows, rows, spark_rows

START = dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc)


def _day(number: float) -> dt.datetime:
    return START + dt.timedelta(days=number)


def _deliver(spark, folder, *messages):
    """One more file of (change_id, siret, siren, day, kind, street) messages."""
    given = [
        (i, siret, siren, _day(day), _day(day), kind, "1", street, "78000", "F" if kind == "fermeture" else "A")
        for i, siret, siren, day, kind, street in messages
    ]
    names = "change_id bigint, siret string, siren string, changed_at timestamp, received_at timestamp, change_kind string, " \
        "numeroVoieEtablissement string, libelleVoieEtablissement string, codePostalEtablissement string, etatAdministratifEtablissement string"
    empty = spark.createDataFrame([], st.FEED_SCHEMA)
    whole = spark.createDataFrame(given, names).unionByName(empty, allowMissingColumns=True).select(*empty.columns)
    whole.coalesce(1).write.mode("append").parquet(folder)


def test_takeovers_across_restarts(spark, tmp_path):
    base, work = str(tmp_path), str(tmp_path / "work")
    feed = f"{base}/establishment_changes.parquet"
    close_a, open_b = (1, "a1", "a", 1, "fermeture", "Rue  X"), (2, "b1", "b", 5, "creation", "RUE X ")
    _deliver(spark, feed, close_a, close_a, (3, "a2", "a", 6, "creation", "RUE X"), (4, "c1", "c", 0.5, "creation", "RUE X"))
    assert jobs.stream_takeover_alerts(spark, base, work).count() == 0
    _deliver(spark, feed, open_b, close_a, (5, "d1", "d", 6, "creation", None), (6, "e1", "e", 7, "modification", "RUE X"))
    first = (1, 2, "a1", "b1", _day(1), _day(5))
    assert spark_rows(jobs.stream_takeover_alerts(spark, base, work)) == rows(first)
    _deliver(spark, feed, open_b, (7, "f1", "f", 31, "creation", "RUE X"), (8, "g1", "g", 31.01, "creation", "RUE X"))
    got = spark_rows(jobs.stream_takeover_alerts(spark, base, work))
    assert got == rows(first, (1, 7, "a1", "f1", _day(1), _day(31)))
    assert spark_rows(jobs.stream_takeover_alerts(spark, base, work)) == got
    assert got == duck_rows(_duck(base), sql.STREAM_TAKEOVER_ALERTS)


def _duck(base):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.execute(f"CREATE VIEW establishment_changes AS SELECT * FROM read_parquet('{base}/establishment_changes.parquet/*.parquet')")
    return con


def test_closures_wait_for_their_deadline(spark, tmp_path):
    base, work = str(tmp_path), str(tmp_path / "work")
    zones = [("a", "2154", "QN1M"), ("a", "2154", "QN2M"), ("b", "2154", "QN1M"), ("c", "2154", "HZ"), ("d", "2154", "QN1M")]
    spark.createDataFrame(zones, "siret string, epsg string, plg_qp24 string").write.parquet(f"{base}/geolocations.parquet")
    feed = f"{base}/establishment_changes.parquet"
    _deliver(spark, feed, *[(i, s, s, 1, "fermeture", "X") for i, s in enumerate("abc")], (9, "b", "b", 3, "reouverture", "X"))
    assert jobs.stream_reopening_watch(spark, base, work).count() == 0
    _deliver(spark, feed, (0, "a", "a", 1, "fermeture", "X"), (10, "d", "d", 7, "fermeture", "X"), (11, "z", "z", 11, "modification", "X"))
    alert = (0, "a", _day(1), _day(8))
    assert spark_rows(jobs.stream_reopening_watch(spark, base, work)) == rows(alert)
    # The site reopens too late, another one just in time.
    _deliver(spark, feed, (12, "a", "a", 11.5, "reouverture", "X"), (13, "d", "d", 14, "reouverture", "X"), (14, "z", "z", 20, "modification", "X"))
    assert spark_rows(jobs.stream_reopening_watch(spark, base, work)) == rows(alert)


def test_alerts_match_the_whole_feed(spark, data_root):
    base = f"{data_root}/sf0.01"
    con = duck_for(base)
    got, wanted = spark_rows(jobs.stream_reopening_watch(spark, base)), duck_rows(con, sql.STREAM_REOPENING_WATCH)
    latest = con.execute("SELECT max(changed_at) FROM establishment_changes").fetchone()[0].astimezone(dt.timezone.utc)
    safe = (latest - dt.timedelta(days=2)).replace(tzinfo=None).isoformat()
    assert not got - wanted and all(row[-1] >= safe for row in wanted - got)

"""The history on two time axes, on messages made up for the tests."""

import datetime as dt
import itertools
import random

import pytest

from etabflow.plans import bitemporal
from etabflow.plans.changes import FEED_COLUMNS

START = dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc)
TIMES = [START + dt.timedelta(hours=h) for h in range(-1, 9)]


def _tables(spark, messages, stock):
    given = spark.createDataFrame(messages, "change_id bigint, siret string, changed_at timestamp, received_at timestamp, codePostalEtablissement string")
    empty = spark.createDataFrame([], ", ".join(f"{c} {'bigint' if c == 'change_id' else 'timestamp' if c.endswith('_at') else 'boolean' if c == 'etablissementSiege' else 'string'}" for c in FEED_COLUMNS))
    sites = spark.createDataFrame(stock, "siret string, etatAdministratifEtablissement string, codePostalEtablissement string")
    return sites, given.unionByName(empty, allowMissingColumns=True)


def _said(messages, stock, siret, valid_at, known_at):
    """The postcode by plain reading: the latest change among those known."""
    known = [m for m in messages if m[1] == siret and m[3] <= known_at and m[2] <= valid_at]
    if known:
        return {max(known, key=lambda m: (m[2], m[0]))[4]}
    return {postcode for s, _, postcode in stock if s == siret}


@pytest.mark.parametrize("partitions", [1, 13])
def test_every_pair_of_instants(spark, partitions):
    draw = random.Random(partitions)
    messages = [
        (i, draw.choice(["hot", "hot", "hot", "a", "new"]), draw.choice(TIMES[1:8]), draw.choice(TIMES[1:8]), f"p{i}") for i in range(150)
    ]
    stock = [("hot", "A", "stock"), ("a", None, "stock"), ("quiet", "F", None)]
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    history = bitemporal.known_history(*_tables(spark, messages + messages[:9], stock)).collect()
    spark.conf.set("spark.sql.shuffle.partitions", 4)
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len({(r.siret, r.change_id, r.known_from) for r in history}) == len(history) <= 2 * len(messages) + 3

    def holds(start, end, instant):
        start, end = (t and t.astimezone(dt.timezone.utc) for t in (start, end))
        return (start is None or start <= instant) and (end is None or end > instant)

    for siret, valid_at, known_at in itertools.product(("hot", "a", "new", "quiet"), TIMES, TIMES):
        rows = [r for r in history if r.siret == siret and holds(r.valid_from, r.valid_to, valid_at) and holds(r.known_from, r.known_to, known_at)]
        assert [r.codePostalEtablissement for r in rows] == list(_said(messages, stock, siret, valid_at, known_at))


def test_look_up_of_a_late_closure(spark):
    messages = [(1, "a", TIMES[2], TIMES[6], "closed"), (2, "a", TIMES[4], TIMES[4], "moved")]
    history = bitemporal.known_history(*_tables(spark, messages, [("a", "A", "old")]))
    said = {
        (v, k): bitemporal.as_known_on(history, TIMES[v], TIMES[k]).first().codePostalEtablissement
        for v, k in [(3, 3), (3, 5), (3, 7), (5, 5), (5, 7), (1, 7)]
    }
    assert said == {(3, 3): "old", (3, 5): "old", (3, 7): "closed", (5, 5): "moved", (5, 7): "moved", (1, 7): "old"}

"""Survival curves on sites made up for the test."""

import datetime as dt

import pytest

from etabflow.plans import survival

SCHEMA = "activitePrincipaleEtablissement string, dateCreationEtablissement string, etatAdministratifEtablissement string, dateDebut string"


def test_open_sites_count_while_they_are_seen(spark):
    sites = [
        ("10.1A", "2020-01-01", "F", "2020-07-01"),  # closes in its first year
        ("10.1A", "2020-01-01", "F", "2022-07-01"),  # in its third
        ("10.1A", "2023-06-01", "A", None),  # seen for two and a half years
        ("10.1A", "2019-01-01", "F", "2027-01-01"),  # closes after the end: open for seven years
        ("20.1A", "2025-06-01", "A", None),  # seen for less than a year: no row
        (None, "2024-01-01", "F", "2024-01-01"),  # closes at once
        (None, "2022-01-01", "A", "x"),
    ]
    ignored = [("10.1A", None, "A", None), ("10.1A", "2026-02-01", "A", None), ("10.1A", "2020-01-01", "f", "2021-01-01"),
               ("10.1A", "2020-01-01", "F", "2021-02-30"), ("10.1A", "2020-01-01", "F", "2019-01-01"), ("10.1A", "2020-01-01", None, None)]
    durations = survival.site_durations(spark.createDataFrame(sites + ignored, SCHEMA), dt.date(2026, 1, 1))
    got = {(r.division, r.years): (r.at_risk, r.survival) for r in survival.survival_curves(durations).collect()}
    # Three of four outlast the first closure, two of three the second.
    wanted = {("10", years): (3 if years < 3 else 1, 0.75 if years < 3 else 0.5) for years in range(1, 8)}
    wanted |= {(None, years): (1, 0.5) for years in range(1, 5)}
    assert got.keys() == wanted.keys()
    assert all(got[k] == pytest.approx(wanted[k]) for k in wanted)


def test_everything_closed(spark):
    rows = [("1", 400, True), ("1", 800, True)]
    got = survival.survival_curves(spark.createDataFrame(rows, "division string, days int, closed boolean")).collect()
    assert [(r.years, r.at_risk, r.survival) for r in sorted(got)] == [(1, 2, 1.0), (2, 1, 0.5)]

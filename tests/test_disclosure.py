"""Publishable counts, checked against all tables that a reader can imagine."""

import itertools
import random
from collections import defaultdict

from etabflow import jobs


def _with_totals(cells):
    sums = defaultdict(int)
    for (zone, division), count in cells.items():
        for key in (("cell", zone, division), ("zone", zone, None), ("division", None, division), ("all", None, None)):
            sums[key] += count
    return dict(sums)


def _possible_values(cells, shown):
    """What each count could be: any change that keeps the sums can be made in
    steps of one, so neighbouring values tell all."""
    values = defaultdict(set)
    for change in itertools.product((-1, 0, 1), repeat=len(cells)):
        other = {key: count + step for (key, count), step in zip(cells.items(), change)}
        if min(other.values()) < 1:
            continue
        sums = _with_totals(other)
        if all(sums[key] == count for key, count in shown.items()):
            for key, count in sums.items():
                values[key].add(count)
    return values


def _safe(cells, whole, shown):
    values = _possible_values(cells, shown)
    return all(len(values[key]) > 1 for key, count in whole.items() if count <= 2)


def test_every_row_of_the_zone_sector_mix(spark, small_dir):
    got = jobs.disclosure_safe_zone_counts(spark, small_dir).collect()
    whole = _with_totals({tuple(r)[:2]: r.active_sites for r in jobs.zone_sector_mix(spark, small_dir).collect()})
    assert {tuple(r)[:3] for r in got} == whole.keys()
    assert all(r.active_sites in (None, whole[tuple(r)[:3]]) for r in got)

"""What the register said on one day about another day.

Every message about a site has two times: when the change took place
(``changed_at``) and when the register learned of it (``received_at``). A late
message changes what is known about the past, so each row of the history has two
periods: when its state held, and when the register said so.

Each site's messages are read from the latest change backwards. A stack keeps
the later messages that an earlier one can still see: those received before all
that lie between. An arrival alters at most one other message's validity, so the
history has at most two rows per message.
"""

from __future__ import annotations

import datetime as _dt
import sys
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from etabflow.plans.changes import dedupe_feed
from etabflow.session import shared_dir

# Functions of this module run inside Python tasks; shipping them by value
# lets tasks run where the package is not installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

STATE = ["etatAdministratifEtablissement", "codePostalEtablissement"]
HISTORY_COLUMNS = ["siret", "change_id", "valid_from", "valid_to", "known_from", "known_to", *STATE]
# Before all times, in microseconds: a site's row in the stock is valid and known since ever.
_EVER = -(1 << 63)

# (received, changed) of later messages, the nearest one last.
Later = list[tuple[int, int]]


def _add(later: Later, received: int, changed: int) -> None:
    """Put a message in front of those after it; it hides all received no earlier."""
    while later and later[-1][0] >= received:
        later.pop()
    later.append((received, changed))


def validity_periods(received: int, later: Later) -> list[tuple[int | None, int, int | None]]:
    """``(valid_to, known_from, known_to)`` of a message received at ``received``,
    the newest knowledge first. None means no end."""
    periods: list[tuple[int | None, int, int | None]] = []
    known_to = None
    for arrived, following in [*reversed(later), (_EVER, None)]:
        begin = max(received, arrived)
        if known_to is None or begin < known_to:
            if periods and periods[-1][0] == following:
                periods[-1] = (following, begin, periods[-1][2])
            else:
                periods.append((following, begin, known_to))
            known_to = begin
        if arrived <= received:
            break
    return periods


def _last_sites(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The stack that a partition's last site leaves, and whether it is the only site."""
    part = site = None
    alone, later = True, []
    for batch in batches:
        if not batch.num_rows:
            continue
        last = batch["siret"][-1].as_py()
        alone &= batch["siret"][0].as_py() == last and site in (None, last)
        if site != last:
            site, later = last, []
        own = batch.filter(pc.equal(batch["siret"], last))
        for received, changed in zip(own["received"].to_pylist(), own["changed"].to_pylist()):
            _add(later, received, changed)
        part = batch["part"][0].as_py()
    if part is not None:
        arrived, changed = zip(*later)
        yield pa.record_batch(
            {"part": pa.array([part], pa.int32()), "siret": [site], "alone": [alone], "received": [arrived], "changed": [changed]}
        )


def known_history(establishments: DataFrame, changes: DataFrame) -> DataFrame:
    """The history of every site on both time axes.

    One row per message and longest period from ``known_from`` to ``known_to``
    (excluded) during which its validity, ``valid_from`` to ``valid_to``
    (excluded), stays the same. A null start means since ever, a null end means
    no end. A site's row in ``establishments`` counts as its first message.
    Messages that hold at no instant have no row.

    Sites with very many messages span several partitions. What one partition
    has to know of the next is the stack of the site that they share: as many
    messages as arrived in reverse order.
    """
    shared_dir(establishments.sparkSession)
    ever = F.lit(_EVER).cast("bigint")
    stock = establishments.select("siret", F.lit(None).cast("bigint").alias("change_id"), ever.alias("changed"), ever.alias("received"), *STATE)
    feed = dedupe_feed(changes).select(
        "siret", "change_id", F.unix_micros("changed_at").alias("changed"), F.unix_micros("received_at").alias("received"), *STATE
    )
    order = ["siret", F.col("changed").desc(), F.col("change_id").desc()]
    messages = stock.unionByName(feed).repartitionByRange(*order).sortWithinPartitions(*order)
    messages = messages.withColumn("part", F.spark_partition_id()).checkpoint()

    ends = messages.select("part", "siret", "received", "changed").mapInArrow(
        _last_sites, "part int, siret string, alone boolean, received array<bigint>, changed array<bigint>"
    )
    begins_with: dict[int, tuple[str | None, Later]] = {}
    site, later = None, []
    for end in sorted(ends.collect(), key=lambda row: row.part):
        begins_with[end.part] = (site, later)
        own = list(zip(end.received, end.changed))
        seen = [m for m in later if m[0] < own[0][0]] if end.alone and end.siret == site else []
        site, later = end.siret, seen + own

    schema = "siret string, change_id bigint, changed bigint, valid_to bigint, known_from bigint, known_to bigint, " + ", ".join(f"{c} string" for c in STATE)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        site, later = None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            if later is None:
                site, later = begins_with[batch["part"][0].as_py()]
                later = list(later)
            rows, made = [], []
            keys = zip(*(batch[c].to_pylist() for c in ("siret", "changed", "received")))
            for i, (siret, changed, received) in enumerate(keys):
                if siret != site:
                    site, later = siret, []
                for period in validity_periods(received, later):
                    if period[0] != changed:
                        rows.append(i)
                        made.append(period)
                _add(later, received, changed)
            same = batch.select(["siret", "change_id", "changed", *STATE]).take(pa.array(rows, pa.int64()))
            periods = [pa.array(v, pa.int64()) for v in (zip(*made) if made else [[]] * 3)]
            yield pa.record_batch([*same.columns[:3], *periods, *same.columns[3:]], names=["siret", "change_id", "changed", "valid_to", "known_from", "known_to", *STATE])

    def instant(micros: str) -> Column:
        return F.timestamp_micros(F.nullif(F.col(micros), ever)).alias("valid_from" if micros == "changed" else micros)

    times = [instant(c) for c in ("changed", "valid_to", "known_from", "known_to")]
    return messages.mapInArrow(build, schema).select("siret", "change_id", *times, *STATE)


def as_known_on(history: DataFrame, valid_at: _dt.datetime, known_at: _dt.datetime) -> DataFrame:
    """The state of every site at ``valid_at``, as the register described it at
    ``known_at``. Give both a time zone; naive ones are read in the session's."""

    def within(start: str, end: str, instant: _dt.datetime) -> Column:
        at = F.lit(instant)
        return (F.col(start).isNull() | (F.col(start) <= at)) & (F.col(end).isNull() | (F.col(end) > at))

    found = history.where(within("valid_from", "valid_to", valid_at) & within("known_from", "known_to", known_at))
    return found.select("siret", "change_id", *STATE)

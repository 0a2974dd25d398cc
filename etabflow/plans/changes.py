"""The establishment change feed: deduplication, latest state, merges and
history.

Messages sharing a ``change_id`` are copies of one message. The state of a
site is given by its winning message: the latest ``changed_at``, ties broken
by the larger ``change_id``; arrival order never matters. Winners are found
with a ``max`` over a struct ordered by ``(changed_at, change_id)``, a partial
aggregate: a site with very many messages, or a message sent many times,
reduces inside each task before the shuffle.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from etabflow import functions as fx
from etabflow.operators.sequence import next_in_order

# Site-state columns carried by each message, in establishment-table order.
STATE_COLUMNS = [
    "etablissementSiege",
    "codePostalEtablissement",
    "libelleCommuneEtablissement",
    "codeCommuneEtablissement",
    "numeroVoieEtablissement",
    "libelleVoieEtablissement",
    "dateCreationEtablissement",
    "dateDebut",
    "etatAdministratifEtablissement",
    "activitePrincipaleEtablissement",
]

FEED_COLUMNS = [
    "change_id", "siret", "siren", "changed_at", "received_at", "change_kind", *STATE_COLUMNS
]

ESTABLISHMENT_COLUMNS = [
    "siren",
    "nic",
    "siret",
    "statutDiffusionEtablissement",
    "dateCreationEtablissement",
    "trancheEffectifsEtablissement",
    "dateDernierTraitementEtablissement",
    "etablissementSiege",
    "complementAdresseEtablissement",
    "numeroVoieEtablissement",
    "indiceRepetitionEtablissement",
    "typeVoieEtablissement",
    "libelleVoieEtablissement",
    "codePostalEtablissement",
    "libelleCommuneEtablissement",
    "codeCommuneEtablissement",
    "dateDebut",
    "etatAdministratifEtablissement",
    "enseigne1Etablissement",
    "activitePrincipaleEtablissement",
]


def dedupe_feed(changes: DataFrame) -> DataFrame:
    """One row per ``change_id`` (copies are identical)."""
    return changes.dropDuplicates(["change_id"]).select(*FEED_COLUMNS)


def latest_per_site(changes: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The winning message of each siret with the requested columns."""
    cols = [c for c in (columns or FEED_COLUMNS) if c not in ("siret", "changed_at", "change_id")]
    best = changes.groupBy("siret").agg(
        F.max(F.struct("changed_at", "change_id", *cols)).alias("w")
    )
    return best.select(
        "siret",
        F.col("w.changed_at").alias("changed_at"),
        F.col("w.change_id").alias("change_id"),
        *[F.col(f"w.{c}").alias(c) for c in cols],
    )


def upsert_establishments(establishments: DataFrame, changes: DataFrame) -> DataFrame:
    """Establishments merged with the feed's newest state of each site.

    Sites absent from the feed keep their row. For a site in the feed, the
    owner and the state columns come from the winning message (nulls
    included), the last-processing time becomes its ``changed_at`` and
    ``nic`` the siret's last five characters; other columns keep the stock
    value, null for a new site. Applying the same feed again changes nothing.
    """
    win = latest_per_site(changes, ["siren", *STATE_COLUMNS])
    w = win.select(
        "siret",
        F.lit(True).alias("_in_feed"),
        F.col("changed_at").alias("_changed_at"),
        *[F.col(c).alias(f"_w_{c}") for c in ["siren", *STATE_COLUMNS]],
    )
    joined = establishments.join(w, "siret", "full_outer")
    in_feed = F.col("_in_feed").isNotNull()
    out = []
    for c in ESTABLISHMENT_COLUMNS:
        if c == "siret":
            out.append(F.col("siret"))
        elif c == "nic":
            out.append(F.when(in_feed, F.substring("siret", -5, 5)).otherwise(F.col("nic")).alias(c))
        elif c == "dateDernierTraitementEtablissement":
            out.append(F.when(in_feed, F.col("_changed_at")).otherwise(F.col(c)).alias(c))
        elif c == "siren" or c in STATE_COLUMNS:
            out.append(F.when(in_feed, F.col(f"_w_{c}")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def daily_change_counts(changes: DataFrame) -> DataFrame:
    """Distinct messages and sites per UTC day of ``changed_at`` and kind."""
    msgs = dedupe_feed(changes).select(
        fx.utc_day("changed_at").alias("day"), "change_kind", "siret"
    )
    per_site = msgs.groupBy("day", "change_kind", "siret").agg(F.count(F.lit(1)).alias("_n"))
    return per_site.groupBy("day", "change_kind").agg(
        F.sum("_n").cast("bigint").alias("messages"), F.count(F.lit(1)).alias("sites")
    )


def monthly_change_summary(changes: DataFrame) -> DataFrame:
    """Distinct messages and sites per department of the message's postcode
    and kind of change."""
    msgs = dedupe_feed(changes).select(
        fx.department_of_postcode("codePostalEtablissement").alias("departement"),
        "change_kind",
        "siret",
    )
    per_site = msgs.groupBy("departement", "change_kind", "siret").agg(
        F.count(F.lit(1)).alias("_n")
    )
    return per_site.groupBy("departement", "change_kind").agg(
        F.sum("_n").cast("bigint").alias("messages"), F.count(F.lit(1)).alias("sites")
    )


def zone_change_summary(changes: DataFrame, zone_sites: DataFrame) -> DataFrame:
    """Distinct messages and sites per priority zone and kind of change.

    ``zone_sites`` holds distinct ``(siret, qpv_code)`` of sites located in a
    zone; a site in two zones counts in both.
    """
    msgs = dedupe_feed(changes).select("change_id", "siret", "change_kind")
    per_site = (
        msgs.join(zone_sites, "siret", "inner")
        .groupBy("qpv_code", "change_kind", "siret")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return per_site.groupBy("qpv_code", "change_kind").agg(
        F.sum("_n").cast("bigint").alias("messages"), F.count(F.lit(1)).alias("sites")
    )


def history_intervals(changes: DataFrame) -> DataFrame:
    """One validity interval per message: from its ``changed_at`` to the next
    message's (same siret, ordered by ``changed_at`` then ``change_id``);
    the last one is open and current.

    Successors come from :func:`next_in_order`, which splits a site with a
    very large number of messages over several tasks.
    """
    msgs = dedupe_feed(changes).select(
        "siret", "change_id", "changed_at", "etatAdministratifEtablissement",
        "codePostalEtablissement",
    )
    nxt = next_in_order(msgs, "siret", ["changed_at", "change_id"], ["changed_at", "change_id"])
    return nxt.select(
        "siret",
        "change_id",
        F.col("changed_at").alias("valid_from"),
        F.col("next_changed_at").alias("valid_to"),
        F.col("next_change_id").isNull().alias("is_current"),
        "etatAdministratifEtablissement",
        "codePostalEtablissement",
    )


def state_as_of(
    establishments: DataFrame, changes: DataFrame, instant: _dt.datetime
) -> DataFrame:
    """State of every site valid at ``instant``: the winning message among
    those made at or before it, else the stock row. Give ``instant`` a time
    zone; a naive one is read in the session's zone."""
    counted = changes.where(F.col("changed_at") <= F.lit(instant))
    win = latest_per_site(
        counted, ["etatAdministratifEtablissement", "codePostalEtablissement"]
    ).select(
        "siret",
        "change_id",
        F.col("etatAdministratifEtablissement").alias("_w_state"),
        F.col("codePostalEtablissement").alias("_w_postcode"),
    )
    stock = establishments.select(
        "siret", "etatAdministratifEtablissement", "codePostalEtablissement"
    )
    joined = stock.join(win, "siret", "full_outer")
    from_feed = F.col("change_id").isNotNull()
    return joined.select(
        "siret",
        F.when(from_feed, F.lit("feed")).otherwise(F.lit("stock")).alias("source"),
        "change_id",
        F.when(from_feed, F.col("_w_state"))
        .otherwise(F.col("etatAdministratifEtablissement"))
        .alias("etatAdministratifEtablissement"),
        F.when(from_feed, F.col("_w_postcode"))
        .otherwise(F.col("codePostalEtablissement"))
        .alias("codePostalEtablissement"),
    )


def refresh_published(
    published: DataFrame, refreshed_sites: DataFrame, changes: DataFrame
) -> DataFrame:
    """Replace the rows of sirets named in the feed.

    ``published`` is the current published table, ``refreshed_sites`` the
    published rows recomputed on the merged stock (any superset of the
    affected sirets). Rows of other sirets are kept as written.
    """
    affected = changes.select("siret").distinct()
    kept = published.join(affected, "siret", "left_anti").select(*published.columns)
    fresh = refreshed_sites.join(affected, "siret", "left_semi").select(*published.columns)
    return kept.unionByName(fresh)

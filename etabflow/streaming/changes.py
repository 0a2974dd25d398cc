"""Structured Streaming jobs over the establishment change feed.

Every job writes through ``foreachBatch``: each attempt at a micro-batch
writes a fresh folder (``batch=<id>/attempt=<uuid>``) and then a commit
marker, and the query records its progress in a checkpoint folder. Readers
take exactly one committed attempt per batch id, so a batch replayed after a
stop is counted once, and nothing is ever overwritten or deleted. Folders of
earlier batches can be merged into one, which readers then take instead.

Readers of a job's output combine the batch folders. Stateful jobs emit
monotone updates (a site's winning message only gets newer, a window's count
only grows), so the final value is the maximum over all batches.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from etabflow import functions as fx
from etabflow.session import HadoopFS

FEED_SCHEMA = (
    "change_id bigint, siret string, siren string, changed_at timestamp, received_at timestamp, "
    "change_kind string, etablissementSiege boolean, codePostalEtablissement string, "
    "libelleCommuneEtablissement string, codeCommuneEtablissement string, "
    "numeroVoieEtablissement string, libelleVoieEtablissement string, "
    "dateCreationEtablissement string, dateDebut string, etatAdministratifEtablissement string, "
    "activitePrincipaleEtablissement string"
)

# Columns kept for a site's current state, ordered so that the struct maximum
# picks the latest change, then the larger change id.
STATE_FIELDS = [
    "changed_at",
    "change_id",
    "change_kind",
    "etatAdministratifEtablissement",
    "codePostalEtablissement",
    "dateDebut",
]


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A path the streaming file source accepts: a folder as is, a single
    file as a glob pattern matching exactly that file."""
    fs = HadoopFS(spark, path)
    if fs.is_dir(path):
        return path
    head, name = path.rstrip("/").rsplit("/", 1)
    return f"{head}/{name[:-1]}[{name[-1]}]"


def read_feed(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The change feed at ``path`` (a Parquet file or a folder of them,
    where new files arrive) as a stream."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_source_path(spark, path))


COMMITS_DIR = "_commits"


def _new_attempt(batch_id: int) -> tuple[str, str]:
    """A fresh attempt id and its folder for one micro-batch."""
    attempt_id = uuid.uuid4().hex
    return attempt_id, f"batch={batch_id}/attempt={attempt_id}"


def _commit(spark: SparkSession, sink: str, batch_id: int, attempt_id: str, first: int | None = None) -> None:
    """Mark an attempt complete; written only after all its files. It holds the
    rows of all batches from ``first`` (by default only its own) to ``batch_id``."""
    batches = f"{batch_id}" if first is None else f"{first}-{batch_id}"
    HadoopFS(spark, sink).touch(f"{sink}/{COMMITS_DIR}/{batches}-{attempt_id}")


class Run(NamedTuple):
    """Neighbouring batches whose rows lie in one folder."""

    first: int
    last: int
    folder: str


def committed_runs(spark: SparkSession, sink: str) -> list[Run]:
    """Runs that together hold each committed batch once: merged ones where there
    are any, and one attempt of every other batch."""
    marked = []
    for name in HadoopFS(spark, sink).list_names(f"{sink}/{COMMITS_DIR}"):
        *batches, attempt = name.split("-")
        marked.append((int(batches[0]), -int(batches[-1]), attempt))
    chosen: list[Run] = []
    for first, last, attempt in sorted(marked):
        if not chosen or first > chosen[-1].last:
            chosen.append(Run(first, -last, f"batch={-last}/attempt={attempt}"))
    return chosen


def committed_attempts(spark: SparkSession, sink: str) -> list[str]:
    """The folders of :func:`committed_runs` (``batch=<id>/attempt=<a>``)."""
    return [run.folder for run in committed_runs(spark, sink)]


# Runs of about the same length that are merged into one.
MERGED_AT_ONCE = 10


def _mergeable(runs: list[Run], at_once: int) -> list[Run]:
    """The first ``at_once`` neighbours of the same order of length, if any."""

    def order(run: Run) -> int:
        length, times = run.last - run.first + 1, 0
        while length >= at_once:
            length, times = length // at_once, times + 1
        return times

    for start in range(len(runs) - at_once + 1):
        neighbours = runs[start : start + at_once]
        if len({order(run) for run in neighbours}) == 1:
            return neighbours
    return []


def merge_batches(
    spark: SparkSession, sink: str, rewrite: Callable[[list[str], str], None], at_once: int = MERGED_AT_ONCE
) -> list[str]:
    """Merge the folders of earlier batches, so that readers open few of them
    however long a stream has been running.

    ``rewrite(folders, target)`` writes the rows of the folders to ``target``.
    Runs merge with others of about their length, so a row is rewritten once for
    every tenfold growth only. Readers switch to a merged folder by its marker,
    written last: they see each row once at any moment, and a merge that stops
    half-way changes nothing. Call it between runs of the stream. Returns the
    folders that were replaced; nothing is deleted, as readers may still use them.
    """
    replaced = []
    while runs := _mergeable(committed_runs(spark, sink), at_once):
        attempt_id, folder = _new_attempt(runs[-1].last)
        old = [f"{sink}/{run.folder}" for run in runs]
        rewrite(old, f"{sink}/{folder}")
        _commit(spark, sink, runs[-1].last, attempt_id, first=runs[0].first)
        replaced += old
    return replaced


def commit_batch(spark: SparkSession, sink: str, batch_id: int, write: Callable[[str], None]) -> None:
    """Let ``write(folder)`` store a batch, then mark it complete."""
    attempt_id, folder = _new_attempt(batch_id)
    write(f"{sink}/{folder}")
    _commit(spark, sink, batch_id, attempt_id)


def _batch_writer(sink: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        commit_batch(batch.sparkSession, sink, batch_id, batch.write.parquet)

    return write


def run_to_end(
    stream: DataFrame,
    checkpoint: str,
    writer: Callable[[DataFrame, int], None],
    output_mode: str = "update",
    every: str | None = None,
) -> StreamingQuery:
    """Run a streaming query with its checkpoint.

    By default everything available now is processed and the call returns
    when done (restartable: a rerun continues from the checkpoint). With
    ``every`` (such as ``"1 minute"``) the query keeps running on that
    processing-time trigger and is returned at once.
    """
    writer_stream = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(writer)
    )
    if every:
        return writer_stream.trigger(processingTime=every).start()
    q = writer_stream.trigger(availableNow=True).start()
    q.awaitTermination()
    return q


def _read_batches(spark: SparkSession, sink: str, schema: str, part: str = "") -> DataFrame:
    """Rows of the committed attempts (one per batch); ``part`` selects a
    sub-folder written by the same attempts."""
    folders = [f"{sink}/{a}{part}" for a in committed_attempts(spark, sink)]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*folders)


# --- current state of each site ---------------------------------------------


def site_state_updates(feed: DataFrame) -> DataFrame:
    """Streaming: per siret, the winning message so far (struct maximum).
    Copies of a message do not change a maximum, so no dedupe is needed."""
    return feed.groupBy("siret").agg(F.max(F.struct(*STATE_FIELDS)).alias("w"))


_STATE_SCHEMA = (
    "siret string, w struct<changed_at: timestamp, change_id: bigint, change_kind: string, "
    "etatAdministratifEtablissement: string, codePostalEtablissement: string, dateDebut: string>"
)


def run_site_state(
    feed: DataFrame, checkpoint: str, sink: str, every: str | None = None
) -> StreamingQuery:
    return run_to_end(site_state_updates(feed), checkpoint, _batch_writer(sink), every=every)


def _newest(updates: DataFrame) -> DataFrame:
    return updates.groupBy("siret").agg(F.max("w").alias("w"))


def merge_site_state(spark: SparkSession, sink: str, at_once: int = MERGED_AT_ONCE) -> list[str]:
    """Merge earlier batches, of which only each site's newest state is kept;
    returns the replaced folders (see :func:`merge_batches`)."""

    def rewrite(folders: list[str], target: str) -> None:
        _newest(spark.read.schema(_STATE_SCHEMA).parquet(*folders)).write.parquet(target)

    return merge_batches(spark, sink, rewrite, at_once)


def read_site_state(spark: SparkSession, sink: str) -> DataFrame:
    """Final state: ``(siret, change_id, changed_at, change_kind, state,
    postcode, dateDebut)``."""
    return _newest(_read_batches(spark, sink, _STATE_SCHEMA)).select(
        "siret",
        "w.change_id",
        "w.changed_at",
        "w.change_kind",
        "w.etatAdministratifEtablissement",
        "w.codePostalEtablissement",
        "w.dateDebut",
    )


# --- windowed daily counts ---------------------------------------------------


def windowed_counts(feed: DataFrame, tolerance: str = "2 days") -> DataFrame:
    """Streaming: distinct messages per UTC day of ``changed_at`` and kind.

    The watermark delay is the tolerated lateness plus the window length, so
    a message received at most ``tolerance`` after its window closes is
    never dropped; later ones may be.
    """
    delay = f"{tolerance} 1 day 1 hour"
    dedup = feed.withWatermark("changed_at", delay).dropDuplicates(["change_id", "changed_at"])
    return dedup.groupBy(F.window("changed_at", "1 day"), "change_kind").agg(
        F.count(F.lit(1)).alias("messages")
    )


_COUNTS_SCHEMA = (
    "window struct<start: timestamp, end: timestamp>, change_kind string, messages bigint"
)


def run_windowed_counts(
    feed: DataFrame, checkpoint: str, sink: str, every: str | None = None
) -> StreamingQuery:
    return run_to_end(windowed_counts(feed), checkpoint, _batch_writer(sink), every=every)


def read_windowed_counts(spark: SparkSession, sink: str) -> DataFrame:
    rows = _read_batches(spark, sink, _COUNTS_SCHEMA)
    return rows.groupBy(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "change_kind",
    ).agg(F.max("messages").alias("messages"))


# --- late-message quarantine -------------------------------------------------

LATE_AFTER_SECONDS = 24 * 3600


def lateness_seconds() -> F.Column:
    return F.floor(
        (F.unix_micros("received_at") - F.unix_micros("changed_at")) / F.lit(1_000_000)
    ).cast("bigint")


def late_message_router(sink: str) -> Callable[[DataFrame, int], None]:
    """Split each micro-batch: late messages to ``sink/quarantine``, the rest
    to ``sink/main``."""

    def route(batch: DataFrame, batch_id: int) -> None:
        # Lateness is compared exactly (microseconds), then reported floored.
        delay = F.unix_micros("received_at") - F.unix_micros("changed_at")
        is_late = F.coalesce(delay > F.lit(LATE_AFTER_SECONDS * 1_000_000), F.lit(False))
        tagged = batch.withColumn("_late", is_late).withColumn("lateness_seconds", lateness_seconds())
        late = tagged.where("_late")
        on_time = tagged.where(~F.col("_late")).drop("lateness_seconds", "_late")
        attempt_id, folder = _new_attempt(batch_id)
        late.select("change_id", "siret", "changed_at", "received_at", "lateness_seconds").write.parquet(
            f"{sink}/{folder}/quarantine"
        )
        on_time.write.parquet(f"{sink}/{folder}/main")
        _commit(batch.sparkSession, sink, batch_id, attempt_id)

    return route


def run_late_quarantine(
    feed: DataFrame, checkpoint: str, sink: str, every: str | None = None
) -> StreamingQuery:
    """Route every message, however late its file arrives. Messages sent twice
    are written twice and read once."""
    return run_to_end(feed, checkpoint, late_message_router(sink), output_mode="append", every=every)


def read_on_time(spark: SparkSession, sink: str) -> DataFrame:
    """Messages that continued to the main output."""
    return _read_batches(spark, sink, FEED_SCHEMA, part="/main").dropDuplicates(["change_id"])


def read_quarantine(spark: SparkSession, sink: str) -> DataFrame:
    rows = _read_batches(
        spark,
        sink,
        "change_id bigint, siret string, changed_at timestamp, received_at timestamp, "
        "lateness_seconds bigint",
        part="/quarantine",
    )
    cols = ["change_id", "siret", "changed_at", "received_at", "lateness_seconds"]
    return rows.select(*cols).dropDuplicates(["change_id"])


# --- closure alerts in priority zones ----------------------------------------


def closure_alerts(feed: DataFrame, zone_sites: DataFrame) -> DataFrame:
    """Streaming: closures (state exactly 'F') of sites in a zone.

    ``zone_sites`` is a static ``(siret, qpv_code, nom_qpv)`` table. No message
    is too late to alert; one sent twice is written twice and read once.
    """
    closures = feed.where(F.col("etatAdministratifEtablissement") == "F").select("change_id", "siret", "changed_at")
    return closures.join(zone_sites, "siret", "inner").select(
        "change_id", "siret", "changed_at", "qpv_code", "nom_qpv"
    )


def run_closure_alerts(
    feed: DataFrame, zone_sites: DataFrame, checkpoint: str, sink: str, every: str | None = None
) -> StreamingQuery:
    return run_to_end(
        closure_alerts(feed, zone_sites), checkpoint, _batch_writer(sink), "append", every=every
    )


def read_alerts(spark: SparkSession, sink: str) -> DataFrame:
    rows = _read_batches(
        spark,
        sink,
        "change_id bigint, siret string, changed_at timestamp, qpv_code string, nom_qpv string",
    )
    cols = ["change_id", "siret", "changed_at", "qpv_code", "nom_qpv"]
    return rows.select(*cols).dropDuplicates(["change_id", "qpv_code"])


# --- likely takeovers ----------------------------------------------------------

# How long after a change its message may arrive and still be matched for sure.
TOLERANCE = "2 days"
TAKEOVER_WINDOW = "30 days"

_TAKEOVERS = (
    "closed_change_id bigint, opened_change_id bigint, closed_siret string, opened_siret string, "
    "closed_at timestamp, opened_at timestamp"
)


def _of_whole_feed(condition: Column) -> Column:
    """The condition, tied to the time of change. Otherwise Spark would apply it
    before the watermark, which would then follow the matching messages only and
    stand still while the feed goes on."""
    return F.when(F.col("changed_at").isNotNull(), condition)


def _once_each(feed: DataFrame, kind: str, prefix: str) -> DataFrame:
    """Messages of one kind with an address, without copies sent again."""
    unknown = F.lit(None).cast("string")
    address = fx.address_key(
        "numeroVoieEtablissement", unknown, unknown, "libelleVoieEtablissement", "codePostalEtablissement"
    )
    wanted = _of_whole_feed((F.col("change_kind") == kind) & address.isNotNull())
    messages = feed.withWatermark("changed_at", TOLERANCE).where(wanted).select(
        address.alias(f"{prefix}_address"), F.col("siren").alias(f"{prefix}_siren"), F.col("siret").alias(f"{prefix}_siret"),
        F.col("change_id").alias(f"{prefix}_change_id"), F.col("changed_at").alias(f"{prefix}_at"),
    )
    return messages.dropDuplicates([f"{prefix}_change_id", f"{prefix}_at"])


def takeover_alerts(feed: DataFrame, spread: int = 8) -> DataFrame:
    """Streaming: a closure and an opening by another legal unit at the same
    address, at most 30 days later. Either message may arrive first.

    A closure is forgotten once no opening can match it any more, and an opening
    once all closures before it must have arrived. Addresses that host very many
    companies are split over ``spread`` tasks, each of which knows all closures.
    """
    closed = _once_each(feed, "fermeture", "closed").withColumn("closed_part", F.explode(F.sequence(F.lit(0), F.lit(spread - 1))))
    opened = _once_each(feed, "creation", "opened").withColumn("opened_part", F.pmod(F.hash("opened_change_id"), F.lit(spread)))
    same_place = (F.col("closed_address") == F.col("opened_address")) & (F.col("closed_part") == F.col("opened_part"))
    soon_after = F.expr(f"opened_at >= closed_at AND opened_at <= closed_at + INTERVAL {TAKEOVER_WINDOW}")
    pairs = closed.join(opened, same_place & soon_after & (F.col("closed_siren") != F.col("opened_siren")))
    return pairs.select(*[field.split()[0] for field in _TAKEOVERS.split(", ")])


def run_takeover_alerts(feed: DataFrame, checkpoint: str, sink: str, every: str | None = None) -> StreamingQuery:
    return run_to_end(takeover_alerts(feed), checkpoint, _batch_writer(sink), "append", every=every)


def read_takeover_alerts(spark: SparkSession, sink: str) -> DataFrame:
    """Each takeover once: the state behind it survives restarts."""
    return _read_batches(spark, sink, _TAKEOVERS)


# --- closures without a reopening ------------------------------------------------

REOPENING_WINDOW = "7 days"
_UNOPENED = "change_id bigint, siret string, closed_at timestamp, deadline timestamp"


def unreopened_closures(feed: DataFrame, watched_sites: DataFrame) -> DataFrame:
    """Streaming: closures of ``watched_sites`` (siret) whose site was not active
    again within a week.

    A closure waits for a reopening until the feed has moved past its deadline
    and the tolerated lateness; only then does the outer join give it up, which
    is the alert. Nothing is kept longer.
    """
    feed = feed.withWatermark("changed_at", TOLERANCE)
    closures = (
        feed.where(_of_whole_feed(F.col("change_kind") == "fermeture"))
        .select("change_id", "siret", F.col("changed_at").alias("closed_at"))
        .join(watched_sites.select("siret").distinct(), "siret", "left_semi")
        .dropDuplicates(["change_id", "closed_at"])
    )
    active = feed.where(_of_whole_feed(fx.is_active("etatAdministratifEtablissement"))).select(
        F.col("siret").alias("active_siret"), F.col("changed_at").alias("active_at")
    )
    reopened = F.expr(f"siret = active_siret AND active_at > closed_at AND active_at <= closed_at + INTERVAL {REOPENING_WINDOW}")
    waited = closures.join(active, reopened, "left_outer").where("active_siret IS NULL")
    return waited.select("change_id", "siret", "closed_at", F.expr(f"closed_at + INTERVAL {REOPENING_WINDOW}").alias("deadline"))


def run_reopening_watch(
    feed: DataFrame, watched_sites: DataFrame, checkpoint: str, sink: str, every: str | None = None
) -> StreamingQuery:
    return run_to_end(unreopened_closures(feed, watched_sites), checkpoint, _batch_writer(sink), "append", every=every)


def read_reopening_watch(spark: SparkSession, sink: str) -> DataFrame:
    """Each closure without a reopening once."""
    return _read_batches(spark, sink, _UNOPENED)


# --- live active-site counts per department ----------------------------------


def _active_sites(sites: DataFrame, weight: int) -> DataFrame:
    return sites.where(fx.is_active("etatAdministratifEtablissement")).select(
        fx.department_of_postcode("codePostalEtablissement").alias("departement"), F.lit(weight).alias("sites")
    )


def read_active_counts(spark: SparkSession, stock: DataFrame, sink: str) -> DataFrame:
    """Active sites per department, now: those of the stock, less those of the
    stock that the feed has touched, plus the touched sites in their current
    state. Departments without an active site are left out.

    ``sink`` is that of :func:`run_site_state`, so the stream itself never reads
    the stock, and only touched sites are joined.
    """
    touched = read_site_state(spark, sink)
    replaced = stock.join(touched.select("siret"), "siret", "left_semi")
    sites = _active_sites(stock, 1).unionByName(_active_sites(replaced, -1)).unionByName(_active_sites(touched, 1))
    counts = sites.groupBy("departement").agg(F.sum("sites").cast("bigint").alias("active_sites"))
    return counts.where(F.col("active_sites") > 0)

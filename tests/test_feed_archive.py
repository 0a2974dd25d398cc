"""The feed's archive over several runs, on deliveries cut from the feed."""

import os

import pytest

from etabflow import jobs
from etabflow import reference_sql as sql
from etabflow.streaming import archive as ar
from etabflow.streaming import changes as st
from tests.conftest import duck_for
from tests.helpers import duck_rows, spark_rows


@pytest.fixture
def deliveries(spark, small_dir, tmp_path):
    """A function that delivers one of twelve parts of the feed; each part also
    repeats messages of the part before."""
    source = spark.read.parquet(f"{small_dir}/establishment_changes.parquet")
    feed = f"{tmp_path}/establishment_changes.parquet"

    def deliver(part):
        source.where(f"change_id % 12 = {part} OR change_id % 36 = {part - 1}").coalesce(1).write.mode("append").parquet(feed)

    return deliver


def _stored_files(path, folders):
    """The day folder of every stored file."""
    return [at for folder in folders for at, _, names in os.walk(f"{path}/{folder}") for f in names if f.endswith(".parquet")]


def test_archive_over_many_runs(spark, small_dir, tmp_path, deliveries):
    base, work = str(tmp_path), f"{tmp_path}/work"
    path = f"{work}/archive"
    for part in range(12):
        deliveries(part)
        ar.run_archive(st.read_feed(spark, f"{base}/establishment_changes.parquet"), f"{work}/checkpoint", path)
        if part == 4:
            # The process stops after it stored a batch, before it recorded that.
            os.remove(f"{work}/checkpoint/commits/{part}")
            os.remove(f"{work}/checkpoint/commits/.{part}.crc")
        if part == 7:
            # It stops in the middle of a merge.
            with pytest.raises(InterruptedError):
                st.merge_batches(spark, path, _interrupted, at_once=3)
    wanted = duck_rows(duck_for(small_dir), sql.CHANGE_FEED_ARCHIVE)
    before = ar.read_archive(spark, path)
    assert spark_rows(before) == wanted
    files = _stored_files(path, st.committed_attempts(spark, path))
    replaced = ar.merge_archive(spark, path, at_once=3)
    assert len(st.committed_attempts(spark, path)) < 6 <= len(replaced)
    merged = _stored_files(path, st.committed_attempts(spark, path))
    assert len(merged) < len(files) and len(merged) == len(set(merged))
    # A reader that began before the merge is not disturbed.
    assert spark_rows(before) == spark_rows(ar.read_archive(spark, path)) == wanted
    # Nothing new has arrived.
    assert spark_rows(jobs.change_feed_archive(spark, base, work)) == wanted


def _interrupted(folders, target):
    os.makedirs(f"{target}/day=2026-12-01")
    raise InterruptedError


def test_stop_between_merge_and_record(spark, tmp_path, deliveries):
    base, work = str(tmp_path), f"{tmp_path}/work"
    for part in range(3):
        deliveries(part)
        wanted = spark_rows(jobs.change_feed_archive(spark, base, work))
    ar.merge_archive(spark, f"{work}/archive", at_once=3)
    os.remove(f"{work}/checkpoint/commits/2")
    os.remove(f"{work}/checkpoint/commits/.2.crc")
    assert spark_rows(jobs.change_feed_archive(spark, base, work)) == wanted


@pytest.mark.parametrize("data_set", ["sf0.001", "odd"])
def test_archive_of_one_run(spark, data_root, data_set):
    base = f"{data_root}/{data_set}"
    assert spark_rows(jobs.change_feed_archive(spark, base)) == duck_rows(duck_for(base), sql.CHANGE_FEED_ARCHIVE)


def test_site_state_survives_merges(spark, small_dir, tmp_path, deliveries):
    base, sink = str(tmp_path), f"{tmp_path}/sink"
    for part in range(12):
        deliveries(part)
        st.run_site_state(st.read_feed(spark, f"{base}/establishment_changes.parquet"), f"{tmp_path}/checkpoint", sink)
        st.merge_site_state(spark, sink, at_once=3)
    assert len(st.committed_attempts(spark, sink)) < 6
    assert spark_rows(st.read_site_state(spark, sink)) == duck_rows(duck_for(small_dir), sql.STREAM_ESTABLISHMENT_STATE)

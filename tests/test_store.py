"""Tests for atomic multi-table batch commits and the commit log."""

import pytest

from bibliomill.errors import UnfinishedOutputError
from bibliomill.operators.word_count import COUNT_SCHEMA, sum_counts
from bibliomill.sources.filesystem import Location
from bibliomill.sources.store import CommitLog, Store, Table
from tests.support import inject_failure, collect_sorted_rows

COUNTS_TABLE = Table("counts", COUNT_SCHEMA, sum_counts)
LOG_TABLE = Table("log", COUNT_SCHEMA)


@pytest.fixture
def one(spark):
    return spark.createDataFrame([("a", 1)], COUNT_SCHEMA).coalesce(1)


def test_batch_commits_are_idempotent(spark, tmp_path, one):
    store = Store(spark, str(tmp_path))
    assert collect_sorted_rows(store.read(COUNTS_TABLE)) == []
    for batch_id in ("a/1 *", "1", "a/1 *", "x-1"):
        store.commit(batch_id, {COUNTS_TABLE: one})

    assert collect_sorted_rows(Store(spark, str(tmp_path)).read(COUNTS_TABLE)) == [
        ("a", 3)
    ]
    assert collect_sorted_rows(store.read(COUNTS_TABLE, as_of="1")) == [("a", 2)]
    with pytest.raises(UnfinishedOutputError):
        store.read(COUNTS_TABLE, as_of="2")


def test_failed_commit_leaves_tables_unchanged(spark, tmp_path, one):
    store = Store(spark, str(tmp_path))
    store.commit("first", {COUNTS_TABLE: one})
    with pytest.raises(Exception, match="stopped"):
        store.commit("second", {COUNTS_TABLE: one, LOG_TABLE: inject_failure(one)})
    assert collect_sorted_rows(store.read(COUNTS_TABLE)) == [("a", 1)]

    store.commit("second", {COUNTS_TABLE: one, LOG_TABLE: one})
    assert collect_sorted_rows(store.read(COUNTS_TABLE)) == [("a", 2)]
    assert collect_sorted_rows(store.read(LOG_TABLE)) == [("a", 1)]


def test_compaction_enforces_max_parts(spark, tmp_path, one):
    store = Store(spark, str(tmp_path), max_parts=2)
    for batch_id in range(6):
        store.commit(str(batch_id), {COUNTS_TABLE: one})
        assert store.read_unmerged(COUNTS_TABLE).count() <= 2
    store.compact(COUNTS_TABLE)
    assert collect_sorted_rows(store.read_unmerged(COUNTS_TABLE)) == [("a", 6)]


def test_commit_log_lookups_avoid_full_scan(spark, tmp_path, monkeypatch):
    log = CommitLog(spark, str(tmp_path))
    files_read = []
    original_read_text = Location.read_text
    for step in range(37):
        log.record(f"step {step}", {"number": step}, after=step)
    monkeypatch.setattr(
        Location,
        "read_text",
        lambda file: files_read.append(file) or original_read_text(file),
    )

    log = CommitLog(spark, str(tmp_path))

    assert (len(log), log.note("step 5"), log.note(), log.has("other")) == (
        37,
        {"number": 5},
        {"number": 36},
        False,
    )
    assert len(files_read) <= 5


def test_commit_log_ignores_uncommitted_claims_and_recovers_missing_claims(
    spark, tmp_path
):
    log = CommitLog(spark, f"{tmp_path}/log")
    log._claim("stopped", 1)
    log.record("finished", {}, after=0)
    assert not log.has("stopped")

    (tmp_path / "copy/_commits").mkdir(parents=True)
    (tmp_path / "copy/_commits/00000001.json").write_text(
        (tmp_path / "log/_commits/00000001.json").read_text()
    )
    assert CommitLog(spark, f"{tmp_path}/copy").has("finished")

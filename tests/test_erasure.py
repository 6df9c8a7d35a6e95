"""Erasing users, also when the job is stopped on the way.  The log is made up for the tests."""

import datetime as dt
from pathlib import Path

import pytest

from tests.fixtures import events_df
from viewlog.operators.clean import clean_events
from viewlog.operators.metrics import METRIC_COLUMNS, daily_metrics
from viewlog.plans import erasure
from viewlog.sources.storage import read_partitioned, write_partitions
from viewlog.sources.tables import CLEAN_SCHEMA, METRICS_SCHEMA

USERS = ["u_7", "U_8"]
LOG = [
    (user, "t", 10, "ios", "KR", f"2025-09-0{day}T10:00:00")
    for day, users in {
        1: ["u_7", "u_7", " u_7", "u_1", None], 2: ["U_7", "u_8\t"], 3: ["u_70", "u_1", None], 4: ["u_8", "", "u_1", "u_1"],
    }.items()
    for user in users
]
LOSSES = {dt.date(2025, 9, 1): (3, 2, 1), dt.date(2025, 9, 2): (2, 0, 0), dt.date(2025, 9, 4): (1, 3, 2)}


@pytest.fixture()
def store(spark, scratch):
    clean = clean_events(events_df(spark, LOG))
    write_partitions(clean, f"{scratch}/clean", "run_date")
    write_partitions(daily_metrics(clean), f"{scratch}/metrics", "run_date")
    return scratch


def rows(df):
    return sorted(map(repr, df.collect()))


def check(spark, root):
    left = read_partitioned(spark, f"{root}/clean", CLEAN_SCHEMA)
    wanted = clean_events(events_df(spark, [r for r in LOG if (r[0] or "").strip().lower() not in ("u_7", "u_8")]))
    assert rows(left) == rows(wanted.select(*left.columns))
    assert rows(read_partitioned(spark, f"{root}/metrics", METRICS_SCHEMA)) == rows(daily_metrics(left).select(*METRIC_COLUMNS))


def files(root, table, day):
    folder = Path(root.removeprefix("file:")) / table / f"run_date=2025-09-0{day}"
    return {(f.name, f.stat().st_mtime_ns) for f in folder.iterdir()}


def test_only_partitions_with_the_users_change(spark, store):
    before = [files(store, table, 3) for table in ("clean", "metrics")]
    lost = erasure.erase_users(spark, store, USERS)
    assert {r.run_date: tuple(r)[1:] for r in lost.collect()} == LOSSES
    check(spark, store)
    assert before == [files(store, table, 3) for table in ("clean", "metrics")]
    assert erasure.erase_users(spark, store, USERS).count() == 0
    check(spark, store)


def test_kept_rows_are_dealt_out_once(spark, store, monkeypatch):
    dealt, write = {}, erasure.write_partitions

    def noting(df, root, column, rebalance=True):
        dealt[root.rpartition("/")[2]] = rebalance
        write(df, root, column, rebalance=rebalance)

    monkeypatch.setattr(erasure, "write_partitions", noting)
    erasure.erase_users(spark, store, USERS)
    assert dealt == {"clean": False, "metrics": True}
    check(spark, store)


@pytest.mark.parametrize(
    ("step", "call"),
    [("is_complete", 1), ("is_complete", 2), ("is_complete", 3), ("write_partitions", 1), ("write_partitions", 2), ("replace_partition", 1)],
)
def test_a_stopped_job_is_taken_up(spark, store, monkeypatch, step, call):
    calls, go_on = [], getattr(erasure, step)

    def stopping(*args, **kwargs):
        calls.append(args)
        if len(calls) == call:
            raise KeyboardInterrupt
        return go_on(*args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(erasure, step, stopping)
        erasure.erase_users(spark, store, USERS)
    lost = erasure.erase_users(spark, store, reversed(USERS))
    assert {r.run_date: tuple(r)[1:] for r in lost.collect()} == LOSSES
    check(spark, store)


def test_later_deliveries_are_erased_by_the_next_request(spark, store):
    erasure.erase_users(spark, store, USERS)
    write_partitions(clean_events(events_df(spark, LOG[:5])), f"{store}/clean", "run_date")
    assert [tuple(r) for r in erasure.erase_users(spark, store, USERS).collect()] == [(dt.date(2025, 9, 1), 3, 2, 1)]
    check(spark, store)

"""Streaming jobs over small hand-made deliveries, including late rows and restarts."""

from __future__ import annotations

import os
import tempfile

from loanlens.operators.history import entries_history, known_dpd_rows
from loanlens.sources.change_log import add_changes, newest_rows
from loanlens.sources.keyed_table import replace_keys
from loanlens.sources.tables import read_snapshot_stream
from loanlens.streaming import crossings, portfolio
from loanlens.streaming.fact_merge import merge_dpd_facts
from tests.builders import d, snapshot, table, tables
from tests.compare import diff_rows


def deliver(spark, folder: str, rows: list[dict]) -> None:
    table(spark, "snapshots", rows).coalesce(1).write.mode("append").parquet(folder)


def run_events(spark, folder: str, events: str, progress: str) -> None:
    crossings.start_crossing_events(spark, read_snapshot_stream(spark, folder), events, progress).awaitTermination()


def test_late_row_rewrites_later_events_and_restart_resumes(spark):
    base = tempfile.mkdtemp(prefix="stream-test-")
    folder, events, progress = (os.path.join(base, n) for n in ("in", "events", "progress"))
    first = [
        snapshot(1, 10, d(4, 1), 0),
        snapshot(1, 10, d(4, 3), 40),
        snapshot(2, 10, d(4, 1), 95),
        snapshot(2, 10, d(4, 1), 95),
    ]
    deliver(spark, folder, first)
    run_events(spark, folder, events, progress)
    got = {(r.deal_id, r.snapshot_date, r.threshold) for r in crossings.read_events(spark, events).collect()}
    assert (1, d(4, 3), 31) in got and len([g for g in got if g[0] == 2]) == 4

    # A row for 2 April arrives late: 3 April no longer crosses anything.
    late = [snapshot(1, 10, d(4, 2), 35), snapshot(1, 10, d(4, 4), None)]
    deliver(spark, folder, late)
    run_events(spark, folder, events, progress)
    run_events(spark, folder, events, progress)

    final = crossings.read_events(spark, events)
    expected = entries_history(known_dpd_rows(table(spark, "snapshots", first + late)))
    problems = diff_rows([tuple(r) for r in expected.collect()], [tuple(r) for r in final.collect()])
    assert not problems, problems
    assert {(r.snapshot_date, r.threshold) for r in final.filter("deal_id = 1").collect()} == {
        (d(4, 2), 1),
        (d(4, 2), 31),
    }


def test_daily_totals_update_late_days_and_ignore_copies(spark):
    base = tempfile.mkdtemp(prefix="stream-test-")
    folder, totals, progress = (os.path.join(base, n) for n in ("in", "totals", "progress"))
    types = table(spark, "commercial_types", [(2, "Обычный кредит")])
    rates = table(spark, "fx_rates", [])

    def run():
        portfolio.start_daily_totals(
            spark, read_snapshot_stream(spark, folder), types, rates, totals, progress
        ).awaitTermination()

    deliver(spark, folder, [snapshot(1, 10, d(4, 1), 0, 100.0), snapshot(2, 10, d(4, 2), 0, 50.0)])
    run()
    deliver(spark, folder, [snapshot(3, 10, d(4, 1), 0, 25.0), snapshot(1, 10, d(4, 1), 0, 100.0)])
    run()
    got = {(r.snapshot_date, r.loans, r.balance_total) for r in portfolio.read_totals(spark, totals).collect()}
    assert got == {(d(4, 1), 2, 125.0), (d(4, 2), 1, 50.0)}


def test_fact_merge_is_idempotent_and_order_free(spark):
    rows = [(1, 10, d(4, 1), 3), (1, 10, d(4, 2), None), (2, 10, d(4, 1), 0), (2, 10, d(4, 1), 0)]
    pieces = [table(spark, "dpd_facts", rows[:2]), table(spark, "dpd_facts", rows[2:])]
    one, two = (tempfile.mkdtemp(prefix="merge-test-") + "/t" for _ in range(2))
    merge_dpd_facts(spark, table(spark, "dpd_facts", rows), one)
    merge_dpd_facts(spark, table(spark, "dpd_facts", rows), one)
    for piece in reversed(pieces):
        merge_dpd_facts(spark, piece, two)
    cols = ["deal_id", "site_id", "snapshot_date", "dpd"]
    a = sorted(tuple(r) for r in spark.read.parquet(one).select(*cols).collect())
    b = sorted(tuple(r) for r in spark.read.parquet(two).select(*cols).collect())
    assert a == b == sorted({(1, 10, d(4, 1), 3), (1, 10, d(4, 2), None), (2, 10, d(4, 1), 0)}, key=str)


def test_rows_of_any_lateness_change_events_and_totals(spark):
    base = tempfile.mkdtemp(prefix="stream-test-")
    folder, events, totals = (os.path.join(base, n) for n in ("in", "events", "totals"))
    types, rates = table(spark, "commercial_types", [(2, "Обычный кредит")]), table(spark, "fx_rates", [])

    def run():
        run_events(spark, folder, events, os.path.join(base, "events-progress"))
        stream = read_snapshot_stream(spark, folder)
        portfolio.start_daily_totals(spark, stream, types, rates, totals, os.path.join(base, "p")).awaitTermination()

    deliver(spark, folder, [snapshot(1, 10, d(4, 1), 0)] + [snapshot(1, 10, d(5, k), 40) for k in range(1, 31)])
    run()
    assert {(r.snapshot_date, r.threshold) for r in crossings.read_events(spark, events).collect()} == {(d(5, 1), 1), (d(5, 1), 31)}
    # Made up for the test: a row for 2 April that arrives well over a month late.
    deliver(spark, folder, [snapshot(1, 10, d(4, 2), 50), snapshot(2, 10, d(4, 1), 0)])
    run()
    found = crossings.read_events(spark, events)
    assert {(r.snapshot_date, r.threshold) for r in found.collect()} == {(d(4, 2), 1), (d(4, 2), 31)}
    loans = {r.snapshot_date: r.loans for r in portfolio.read_totals(spark, totals).collect()}
    assert loans[d(4, 1)] == 2 and loans[d(4, 2)] == 1 and len(loans) == 32


def test_a_partition_can_become_empty(spark):
    path = tempfile.mkdtemp(prefix="keyed-test-") + "/t"
    rows = spark.createDataFrame([(1, 0), (2, 0), (3, 1)], "k int, part int")
    replace_keys(spark, path, rows, ["k"], "part")
    replace_keys(spark, path, rows.limit(0), ["k"], "part", replaced=rows.filter("part = 0"))
    assert [tuple(r) for r in spark.read.parquet(path).collect()] == [(3, 1)]


def test_latest_state_is_never_replaced_by_an_older_late_row(spark):
    base = tempfile.mkdtemp(prefix="stream-test-")
    folder, states, progress = (os.path.join(base, n) for n in ("in", "states", "progress"))
    rates = table(spark, "fx_rates", [])

    def run():
        portfolio.start_latest_states(
            spark, read_snapshot_stream(spark, folder), rates, states, progress
        ).awaitTermination()

    deliver(spark, folder, [snapshot(1, 10, d(4, 10), 3, 500.0), snapshot(2, 10, d(4, 9), None, 70.0)])
    run()
    # A late row for an earlier day of loan 1, and a newer row for loan 2.
    deliver(spark, folder, [snapshot(1, 10, d(4, 5), 0, 900.0), snapshot(2, 10, d(4, 11), 1, 60.0)])
    run()
    got = {r.deal_id: (r.latest_date, r.dpd, r.balance) for r in portfolio.read_states(spark, states).collect()}
    assert got == {1: (d(4, 10), 3, 500.0), 2: (d(4, 11), 1, 60.0)}


def test_results_stay_the_same_when_changes_are_gathered(spark):
    base = tempfile.mkdtemp(prefix="stream-test-")
    folder, events, states = (os.path.join(base, n) for n in ("in", "events", "states"))
    rates, rows = table(spark, "fx_rates", []), []
    # Made-up histories over three months, delivered out of order, with a copy and a loan that is current throughout.
    days = [d(3, 30), d(5, 2), d(4, 30), d(4, 1), d(5, 1), d(3, 31), d(5, 3)]
    for k, day in enumerate(days):
        new = [snapshot(loan, 10, day, (37 * (k + loan) * loan) % 200, 100.0 + k) for loan in range(1, 6)] + [snapshot(9, 10, day, 0)]
        deliver(spark, folder, [*new, new[0]])
        rows += new
        stream = read_snapshot_stream(spark, folder)
        crossings.start_crossing_events(spark, stream, events, base + "/p1", whole_every=3).awaitTermination()
        portfolio.start_latest_states(spark, stream, rates, states, base + "/p2", whole_every=3).awaitTermination()
    assert sorted(os.listdir(events + "/whole")) == ["batch=2", "batch=5"]
    expected = entries_history(known_dpd_rows(table(spark, "snapshots", rows)))
    found = crossings.read_events(spark, events)
    assert found.columns == expected.columns
    problems = diff_rows([tuple(r) for r in expected.collect()], [tuple(r) for r in found.collect()])
    assert not problems, problems
    latest = portfolio.read_states(spark, states).collect()
    assert len(latest) == 6 and {(r.latest_date, r.balance) for r in latest if r.deal_id < 9} == {(d(5, 3), 106.0)}


def test_a_replayed_batch_changes_nothing(spark):
    path = tempfile.mkdtemp(prefix="changes-test-") + "/t"
    first, second, third = (spark.createDataFrame(rows, "k int, v string") for rows in ([(1, "a"), (2, "b")], [(1, "c")], [(3, None)]))
    for number, rows in ((0, first), (0, first), (1, second), (1, second), (2, third)):
        add_changes(rows, number, path, ["k"], whole_every=2)
    assert sorted(tuple(r) for r in newest_rows(spark, path, ["k"]).collect()) == [(1, "c"), (2, "b"), (3, None)]
    assert newest_rows(spark, path + "-none", ["k"]) is None


def test_an_empty_batch_leaves_the_totals_as_they_are(spark, tmp_path):
    t = tables(spark, snapshots=[snapshot(1, 10, d(4, 1), 0), snapshot(2, 10, d(4, 2), 0)])
    path = str(tmp_path / "totals")
    for rows in (t["snapshots"].limit(0), t["snapshots"], t["snapshots"].limit(0)):
        portfolio.update_totals(spark, rows, t["commercial_types"], t["fx_rates"], path)
    assert sorted((r.snapshot_date, r.loans) for r in portfolio.read_totals(spark, path).collect()) == [(d(4, 1), 1), (d(4, 2), 1)]

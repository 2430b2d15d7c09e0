"""Tests for reconciling the request log with the prediction log. All log rows are synthetic."""

import random
from datetime import timedelta

import pytest

from tests.builders import make_prediction, make_request
from tests.support import assert_matches_sql, assert_rows_equal, at, to_sorted_tuples
from wardflow.errors import FinishedJobError
from wardflow.operators.reconciliation import (
    both_logs,
    find_gaps,
    find_unreconciled_ids,
)
from wardflow.plans import streams, streams_sql
from wardflow.sources.storage import session_setting
from wardflow.sources.tables import SCHEMAS, table_location
from wardflow.streaming.feeds import backfill_tables, read_file_stream
from wardflow.streaming.reconciliation import BulkReconciliation, LogReconciliation
from wardflow.streaming.sinks import AppendSink

LOGS = ("request_log", "prediction_log")
MAX_LATENESS = timedelta(seconds=30)


@pytest.fixture
def deliver(table, root):
    """Return a function that writes one file per log and runs a new job from the checkpoint."""

    def write_and_run(*rows_per_log):
        for name, log_rows in zip(LOGS, rows_per_log):
            (root / name / str(len((root / name).names()))).write(
                table(name, log_rows).coalesce(1)
            )
        job = LogReconciliation(root / "job")
        logs = both_logs(
            *(read_file_stream(root / name, SCHEMAS[name]) for name in LOGS)
        )
        return job, job.catch_up(logs, state_partitions=2)

    return write_and_run


def drop_late_rows(rows):
    return [row for row in rows if row["logged_at"] - row["ts"] <= MAX_LATENESS]


def reconcile_with_anti_joins(requests, predictions):
    def anti_join(left_rows, right_rows):
        for row in left_rows:
            candidates = (
                other
                for other in right_rows
                if other["request_id"] == row["request_id"]
            )
            if not any(
                abs(other["ts"] - row["ts"]) <= MAX_LATENESS for other in candidates
            ):
                yield row["request_id"], row.get("pos", -1), row["ts"], "a", row[
                    "endpoint"
                ]

    successful = [
        r for r in requests if r["status_code"] == 200 and r["endpoint"] != "/Predict"
    ]
    return {("no_prediction", *row) for row in anti_join(successful, predictions)} | {
        ("no_request", *row) for row in anti_join(predictions, requests)
    }


def test_gaps_match_anti_joins_regardless_of_log_interleaving(deliver, table):
    rng, requests, predictions = random.Random(5), [], []
    delays = [0, 0, 1, 30, 30.000001, 200]
    for i in range(300):
        second = rng.randrange(900)
        status = rng.choice([200, 200, 503, None])
        endpoint = rng.choice(["/predict", "/predict/batch", "/Predict"])
        fields = dict(request_id=i, endpoint=endpoint, status_code=status)
        requests += [make_request(second, rng.choice(delays), **fields)] * rng.choice(
            [0, 1, 1, 1, 2]
        )
        for pos in range(rng.randrange(3)):
            offset = rng.choice([0, 0, 0, -30, 30, -30.000001, 30.000001])
            row = make_prediction(
                second + offset, rng.choice(delays), request_id=i, pos=pos
            )
            predictions += [row] * rng.choice([1, 1, 2])
    reqs, preds = (
        sorted(rows, key=lambda row: row["logged_at"])
        for rows in (requests, predictions)
    )
    expected = reconcile_with_anti_joins(drop_late_rows(reqs), drop_late_rows(preds))
    seen = set()

    logs = both_logs(
        table(LOGS[0], drop_late_rows(reqs)), table(LOGS[1], drop_late_rows(preds))
    )
    assert_rows_equal(
        find_gaps(logs.filter("is_request"), logs.filter("NOT is_request")), expected
    )
    for rows in (
        (reqs[:200], []),
        (reqs[200:201], preds[:60]),
        ([], preds[60:-30]),
        (reqs[201:], preds[-30:]),
    ):
        job, _ = deliver(*rows)
        assert seen <= (seen := set(to_sorted_tuples(job.read()))) <= expected
    assert 0.8 * len(expected) < len(seen) < len(expected)
    assert_rows_equal(job.finish(), expected)
    assert_rows_equal(LogReconciliation(job.root).finish(), expected)
    with pytest.raises(FinishedJobError):
        deliver([], [])


def test_gap_is_emitted_and_state_evicted_after_watermark_passes(spark, deliver):
    def make_matched_logs(*seconds):
        rows = [make_prediction(second, request_id=second) for second in seconds]
        return rows, rows

    def get_state_row_counts(query):
        return sorted(
            operator.numRowsTotal for operator in query.lastProgress.stateOperators
        )

    requests, predictions = make_matched_logs(*range(60))
    track_rows_conf = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"
    with session_setting(spark, track_rows_conf, "true"):
        job, query = deliver([*requests, make_request(0, request_id=-1)], predictions)
        # Deduplication state covers the last 31 seconds; join state covers 30 seconds more.
        assert (to_sorted_tuples(job.read()), get_state_row_counts(query)) == (
            [],
            [31, 31, 121],
        )
        job, query = deliver(*make_matched_logs(200))
    assert to_sorted_tuples(job.read()) == [
        ("no_prediction", -1, -1, at(0), "a", "/predict")
    ]
    assert get_state_row_counts(query) == [1, 1, 2]


def test_backfill_splits_large_logs_at_the_same_timestamps(spark, data_root, root):
    data_dir = data_root / "sf0.001"
    logs = [
        (table_location(spark, str(data_dir), name), SCHEMAS[name]) for name in LOGS
    ]
    batch_bytes = sum(location.size_bytes() for location, _ in logs) // 2 + 1
    actual = backfill_tables(
        LogReconciliation(root), logs, both_logs, "logged_at", batch_bytes
    )
    assert_matches_sql(actual, streams_sql.UNMATCHED_LOG_ROWS, data_dir)


def test_request_is_reconciled_only_without_gaps_and_away_from_batch_bounds(table):
    request_times = {
        1: 100,
        2: 100,
        3: 30,
        4: 30.000001,
        5: 170,
        6: 169.999999,
        7: 100,
        None: 100,
    }
    prediction_times = {**request_times, 1: 130, 2: 130.000001, 8: 100}
    del prediction_times[7]
    requests = [
        make_request(second, request_id=i) for i, second in request_times.items()
    ]
    requests.append(make_request(100, request_id=9, status_code=503))
    predictions = [
        make_prediction(second, request_id=i) for i, second in prediction_times.items()
    ]
    logs = both_logs(table(LOGS[0], requests), table(LOGS[1], predictions))
    bounds_us = (round(at(second).timestamp() * 1e6) for second in (0, 200))
    assert_rows_equal(
        find_unreconciled_ids(logs, *bounds_us), [(2,), (3,), (5,), (7,), (8,), (None,)]
    )


def test_requests_matched_within_backfill_bypass_state_store(
    spark, table, root, monkeypatch
):
    matched_rows = [
        make_prediction(second, request_id=second) for second in range(3_000)
    ]
    unmatched_rows = make_request(1_000, request_id=-1), make_prediction(
        2_000, request_id=-2
    )
    for name, row in zip(LOGS, unmatched_rows):
        table_location(spark, root.path, name).write(table(name, [*matched_rows, row]))
    queries = []
    original_catch_up = LogReconciliation.catch_up
    monkeypatch.setattr(
        LogReconciliation,
        "catch_up",
        lambda *args: queries.append(original_catch_up(*args)),
    )

    assert_rows_equal(
        streams.stream_log_reconciliation(spark, root.path).drop(
            "instance_name", "endpoint"
        ),
        [("no_prediction", -1, -1, at(1_000)), ("no_request", -2, 0, at(2_000))],
    )
    batches = [batch for query in queries for batch in query.recentProgress]
    assert (
        0
        < sum(op.numRowsUpdated for batch in batches for op in batch.stateOperators)
        < 300
    )


def test_bulk_reconciliation_is_consistent_across_batches_restarts_and_crashes(
    table, root, monkeypatch
):
    rng, requests, predictions = random.Random(7), [], []
    delays = [0, 0, 1, 30, 30.000001]
    for i in range(2_000):
        second = rng.randrange(1_200)
        status = rng.choice([200, 200, 503, None])
        row = make_request(second, rng.choice(delays), request_id=i, status_code=status)
        requests += [row] * rng.choice([0, 1, 1, 1, 2])
        for pos in range(rng.randrange(4)):
            offset = rng.choice([0, 0, 0, -30, 30, -30.000001, 30.000001, 400])
            row = make_prediction(
                second + offset, rng.choice(delays), request_id=i, pos=pos
            )
            predictions += [row] * rng.choice([1, 1, 2])
    # Clock skew: this prediction arrives early, and its request is fully matched in the next batch.
    predictions += [
        make_prediction(500, -200, request_id=-1),
        make_prediction(500, request_id=-1, pos=1),
    ]
    requests.append(make_request(500, request_id=-1))
    expected = reconcile_with_anti_joins(
        drop_late_rows(requests), drop_late_rows(predictions)
    )

    def write_logs(*time_ranges):
        for name, rows, (start, end) in zip(LOGS, (requests, predictions), time_ranges):
            batch_rows = [
                row for row in rows if at(start) <= row["logged_at"] < at(end)
            ]
            (root / name / str(end)).write(table(name, batch_rows).coalesce(1))

    def run_job():
        job = BulkReconciliation(root / "job")
        job.catch_up(
            both_logs(*(read_file_stream(root / name, SCHEMAS[name]) for name in LOGS)),
            2,
        )
        return job

    def fail_write(*_):
        raise OSError("the disk is gone")

    write_logs((-100, 400), (-100, 400))
    initial_gaps = set(to_sorted_tuples(run_job().read()))
    write_logs((400, 900), (400, 700))
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="the disk is gone"
    ):
        patch.setattr(AppendSink, "write", fail_write)
        run_job()
    assert set() < initial_gaps < set(to_sorted_tuples(run_job().read())) < expected
    write_logs((900, 2_000), (700, 2_000))
    obsolete = [folder.path for folder in run_job().obsolete_folders()]
    assert obsolete == [(root / "job" / "unsettled" / name).path for name in "01"]
    assert_rows_equal(run_job().finish(), expected)
    with pytest.raises(FinishedJobError):
        run_job()

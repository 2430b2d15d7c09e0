"""Streaming results must match batch results regardless of micro-batch boundaries or restarts."""

import json
import os
import random
import shutil
import time
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    make_keyword_weights,
    long_text,
    model,
    make_prediction,
    make_probe,
    make_request,
)
from tests.support import assert_matches_sql, assert_rows_equal, at, to_sorted_tuples
from wardflow.errors import FinishedJobError
from wardflow.operators import alerts, panels
from wardflow.plans import scoring_sql, streams, streams_sql
from wardflow.sources.tables import SCHEMAS, table_location
from wardflow.sources.versions import VersionedOutput
from wardflow.streaming import monitoring, totals
from wardflow.streaming.feeds import backfill, read_file_stream
from wardflow.streaming.scoring import CallScoring
from wardflow.streaming.silver import SilverUpsert
from wardflow.streaming.sinks import AppendSink, TickSink, UpsertSink


@pytest.fixture
def deliver(table, root):
    """Return a helper that writes rows to a new landing file and runs a job from its checkpoint."""

    def write_and_run(job, table_name, rows):
        landing = root / "landing"
        (landing / str(len(landing.names()))).write(table(table_name, rows).coalesce(1))
        job.catch_up(read_file_stream(landing, SCHEMAS[table_name]))
        return job

    return write_and_run


def simulate_log_arrivals(make_row):
    """Return ten minutes of log rows batched in arrival order, along with the on-time subset.

    The log includes duplicates and rows on either side of the lateness threshold.
    """
    rng = random.Random(8)
    rows = [
        make_row(rng, rng.randrange(600), rng.choice([0, 0, 1, 29, 30, 31, 200]))
        for _ in range(500)
    ]
    rows = sorted(rows + rows[::3], key=lambda row: row["logged_at"])
    on_time_rows = [
        row for row in rows if row["logged_at"] - row["ts"] <= timedelta(seconds=30)
    ]
    return [rows[:90], rows[90:91], [], rows[91:500], rows[500:]], on_time_rows


def random_request(rng, second, late_s):
    fields = dict(
        instance_name=rng.choice("ab"),
        status_code=rng.choices([200, 422, 503, None], [30, 3, 2, 1])[0],
    )
    return make_request(
        second, late_s, duration_s=rng.choices([0.004, 0.3], [12, 1])[0], **fields
    )


def random_prediction(rng, second, late_s):
    return make_prediction(
        second, late_s, confidence=rng.random(), inference_s=rng.random() / 100
    )


@pytest.mark.parametrize(
    ("job_class", "name", "make_row", "in_batch"),
    [
        (
            monitoring.RequestPanels,
            "request_log",
            random_request,
            panels.request_series,
        ),
        (
            monitoring.PredictionPanels,
            "prediction_log",
            random_prediction,
            panels.prediction_series,
        ),
        (
            monitoring.RequestAlerts,
            "request_log",
            random_request,
            lambda slots: alerts.states(alerts.request_ticks(slots)),
        ),
    ],
    ids=["request panels", "prediction panels", "alerts"],
)
def test_ticks_match_batch_result_and_final_ticks_are_immutable(
    deliver, table, root, job_class, name, make_row, in_batch
):
    batches, on_time_rows = simulate_log_arrivals(make_row)
    final_rows = set()
    for rows in batches:
        job = deliver(job_class(root / "job"), name, rows)
        assert final_rows <= (
            final_rows := set(to_sorted_tuples(job.read(final_only=True)))
        )
    assert 0 < len(final_rows) < job.read().count()
    assert_rows_equal(job.read(), in_batch(job.slots(table(name, on_time_rows))))


def test_pending_outage_preserves_start_time_across_restarts(deliver, table, root):
    batches = [
        [make_probe(0, False), make_probe(15, False)],
        [
            make_probe(15, False),
            make_probe(20, False),
            make_probe(20, False, instance="b"),
        ],
        [make_probe(25, instance="b"), make_probe(30, False)],
        [make_probe(45), make_probe(1000, False)],
    ]
    for rows in batches:
        job = deliver(monitoring.DownNotifications(root / "job"), "heartbeats", rows)
    transitions = [
        (15, "pending", 15),
        (45, "firing", 15),
        (60, "inactive", 15),
        (1005, "pending", 1005),
        (1020, "inactive", 1005),
    ]
    expected = [("a", at(tick), state, at(since)) for tick, state, since in transitions]
    assert_rows_equal(job.read(), expected[:3])
    assert_rows_equal(job.finish(), expected)


@pytest.mark.parametrize("start", [0, -20_600 * 86_400], ids=["2026", "1969"])
def test_notifications_are_not_retracted_during_outage(deliver, root, start):
    published = []
    for minute in range(3):
        rows = [
            make_probe(start + 60 * minute + second, False)
            for second in range(0, 60, 5)
        ]
        job = deliver(monitoring.DownNotifications(root / "job"), "heartbeats", rows)
        published.append(to_sorted_tuples(job.read(), "tick", "alert_state"))
    outage_states = [(at(start + 15), "pending"), (at(start + 45), "firing")]
    assert published == [outage_states] * 3
    recovery = (at(start + 195), "inactive")
    assert_rows_equal(
        job.finish().select("tick", "alert_state"), [*outage_states, recovery]
    )
    with pytest.raises(FinishedJobError):
        deliver(job, "heartbeats", [])


def test_file_is_processed_regardless_of_modification_time(deliver, table, root):
    job = deliver(
        totals.PredictedMix(root / "job"), "prediction_log", [make_prediction(0)]
    )
    (root / "landing/late").write(table("prediction_log", [make_prediction(1)]))
    for path in Path(root.path, "landing/late").iterdir():
        os.utime(path, (0, time.time() - 8 * 86_400))
    job.catch_up(read_file_stream(root / "landing", SCHEMAS["prediction_log"]))
    assert to_sorted_tuples(job.read()) == [("urgent", 2, 1.0)]


def test_stream_partition_values_match_batch_reader(table, root):
    paths = ["/a b+c%20=é", None, "/predict"]
    rows = [
        make_request(i, endpoint=path, status_code=path and 200)
        for i, path in enumerate(paths)
    ]
    (root / "log").write(
        table("request_log", rows), partition_by=["endpoint", "status_code", "ts"]
    )
    actual = []
    stream = read_file_stream(root / "log", SCHEMAS["request_log"])
    writer = stream.writeStream.foreachBatch(
        lambda batch, _: actual.extend(to_sorted_tuples(batch))
    )
    writer.trigger(availableNow=True).start(
        checkpointLocation=(root / "c").path
    ).awaitTermination()
    assert actual == to_sorted_tuples(table("request_log", rows))


@pytest.fixture(scope="module")
def partitioned(spark, data_root, tmp_path_factory):
    """Return a directory of the smallest sample tables, with each streaming source partitioned."""
    partition_cols = dict(
        api_calls="endpoint", abstracts="condition_label", prediction_log="outcome"
    )
    partition_cols |= dict(request_log="instance_name", heartbeats="instance_name")
    data_dir = tmp_path_factory.mktemp("partitioned")
    for source in (data_root / "sf0.001").glob("*.parquet"):
        if source.stem in partition_cols:
            df = spark.read.parquet(str(source))
            df.write.parquet(
                str(data_dir / source.name), partitionBy=partition_cols[source.stem]
            )
        else:
            (data_dir / source.name).symlink_to(source)
    return str(data_dir)


@pytest.mark.parametrize("batch_share", [2, 0.7], ids=["one batch", "several batches"])
@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (streams.stream_scoring, scoring_sql.CALL_PREDICTIONS),
        (streams.stream_silver_upsert, streams_sql.KEYED_SILVER),
        (streams.stream_dashboard, streams_sql.ON_TIME_PANELS),
        (streams.stream_alerts, streams_sql.ON_TIME_ALERT_STATES),
        (streams.stream_alert_down, streams_sql.DOWN_ALERT_CHANGES),
        (streams.stream_predicted_mix, streams_sql.CLASS_TOTALS),
        (streams.stream_histograms, streams_sql.LATENCY_BUCKETS_BY_INSTANCE),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_partitioned_table_matches_single_file_result(
    spark, data_root, partitioned, monkeypatch, query, sql, batch_share
):
    def backfill_in_batches(job, source, schema, arrival_order):
        return backfill(
            job, source, schema, arrival_order, int(source.size_bytes() * batch_share)
        )

    monkeypatch.setattr(streams, "backfill", backfill_in_batches)
    assert_matches_sql(query(spark, partitioned), sql, data_root / "sf0.001")


def test_job_resumes_after_obsolete_folders_are_deleted(deliver, table, root):
    log = [make_request(second, duration_s=0.5) for second in range(0, 400, 20)]
    for start in (0, 5, 10):
        job = deliver(
            monitoring.RequestAlerts(root / "job"),
            "request_log",
            log[start : start + 5],
        )
    (obsolete_folder,) = job.obsolete_folders()
    shutil.rmtree(obsolete_folder.path)
    deliver(job, "request_log", log[15:])
    expected = alerts.states(alerts.request_ticks(job.slots(table("request_log", log))))
    assert_rows_equal(job.read(), expected)


@pytest.mark.parametrize(
    "job_class", [monitoring.RequestAlerts, totals.LatencyHistograms]
)
def test_batch_replay_after_crash_is_idempotent(deliver, table, root, job_class):
    class CrashAfterStoreJob(job_class):
        def store(self, batch, batch_id):
            super().store(batch, batch_id)
            raise InterruptedError

    log = [make_request(second, duration_s=0.5) for second in range(0, 300, 10)]
    deliver(job_class(root / "job"), "request_log", log[:10])
    with pytest.raises(StreamingQueryException):
        deliver(CrashAfterStoreJob(root / "job"), "request_log", log[10:20])
    resumed = deliver(job_class(root / "job"), "request_log", log[20:])
    assert_rows_equal(
        resumed.read(),
        deliver(job_class(root / "undisturbed"), "request_log", []).read(),
    )


def test_totals_drop_duplicates_and_include_late_rows(deliver, root):
    first = make_prediction(0)
    batches = [
        [first, make_prediction(90_000, predicted="normal")],
        [make_prediction(99_000, outcome="error")],
        [first, first | {"pos": 1}, make_prediction(1)],
    ]
    for rows in batches:
        job = deliver(totals.PredictedMix(root / "job"), "prediction_log", rows)
    assert to_sorted_tuples(job.read()) == [("normal", 1, 0.25), ("urgent", 3, 0.75)]


def test_most_duplicates_are_dropped_before_shuffle(table, root):
    log = [make_prediction(0)] * 50_000 + [
        make_prediction(1, request_id=2**62 + n) for n in range(3)
    ]
    (root / "landing").write(table("prediction_log", log))
    job = totals.PredictedMix(root / "job")
    query = job.catch_up(read_file_stream(root / "landing", SCHEMAS["prediction_log"]))
    (dedup_op,) = (
        op for op in query.lastProgress.stateOperators if op.operatorName == "dedupe"
    )
    assert dedup_op.customMetrics["numDroppedDuplicateRows"] < 500
    assert to_sorted_tuples(job.read()) == [("urgent", 4, 1.0)]


def test_windowed_job_evicts_state_older_than_watermark(deliver, table, root):
    for second in (0, 1000):
        job = deliver(
            monitoring.RequestPanels(root / "job"),
            "request_log",
            [make_request(second)],
        )
    (root / "landing/last").write(table("request_log", [make_request(2000)]))
    query = job.catch_up(read_file_stream(root / "landing", SCHEMAS["request_log"]))
    assert [
        operator.numRowsRemoved for operator in query.lastProgress.stateOperators
    ] == [1, 1]


def test_redelivered_call_is_scored_once(deliver, table, root):
    def make_call(call_id, text):
        return dict(
            call_id=call_id,
            ts=at(0),
            endpoint="/predict",
            payload=json.dumps({"texto": text}),
        )

    first_batch = [make_call(1, long_text("bleeding")), make_call(2, "short")]
    for rows in (first_batch, [*first_batch, make_call(3, long_text("fine"))]):
        job = deliver(
            CallScoring(root / "job", model(table, make_keyword_weights())),
            "api_calls",
            rows,
        )
    assert to_sorted_tuples(job.read(), "call_id", "pos", "predicted") == [
        (1, 0, "urgent"),
        (3, 0, "normal"),
    ]
    assert to_sorted_tuples(job.rejected(), "call_id", "detail") == [
        (2, "texto=too_short")
    ]


def test_silver_upsert_keeps_highest_priority_label(deliver, taxonomy, root):
    a, b, c = map(long_text, "abc")
    for labelled_texts in (
        [(5, a), (4, b), (99, "x")],
        [(2, a), (5, b), (1, "short")],
        [(1, b), (3, a), (5, c)],
    ):
        rows = [
            dict(condition_label=label, medical_abstract=text)
            for label, text in labelled_texts
        ]
        job = deliver(SilverUpsert(root / "job", taxonomy), "abstracts", rows)
    assert to_sorted_tuples(job.read(), "text", "category") == [
        (a, "gut"),
        (b, "growths"),
        (c, "unspecific"),
    ]
    assert to_sorted_tuples(job.rejected(), "condition_label", "text") == [(99, "x")]


def test_silver_upsert_does_not_scan_target_or_rewrite_existing_rows(
    deliver, taxonomy, root
):
    rows = [dict(condition_label=1, medical_abstract=long_text(name)) for name in "abc"]
    job = deliver(SilverUpsert(root / "job", taxonomy), "abstracts", rows[:2])
    # Corrupt the existing Parquet files so that any attempt to read them fails.
    for path in Path(root.path, "job/silver").rglob("*.parquet"):
        path.write_bytes(b"ruined")
    deliver(job, "abstracts", rows)
    assert to_sorted_tuples(
        VersionedOutput(root / "job/silver").latest().read(), "text"
    ) == [(long_text("c"),)]


def test_large_table_is_backfilled_in_arrival_order(spark, data_root, root):
    data_dir = str(data_root / "sf0.01")
    log = table_location(spark, data_dir, "request_log")
    job = monitoring.RequestAlerts(root)
    result = backfill(
        job, log, SCHEMAS["request_log"], "logged_at", log.size_bytes() // 2 - 1
    )
    assert len((root / "checkpoint/commits").names("[0-9]*")) == 3
    assert_matches_sql(result, streams_sql.ON_TIME_ALERT_STATES, data_dir)


def test_running_job_updates_output_without_changing_session_config(spark, table, root):
    original_conf = spark.conf.getAll
    landing = root / "landing"
    job = totals.PredictedMix(root / "job")
    (landing / "0").write(table("prediction_log", [make_prediction(0)]))
    query = job.start(
        read_file_stream(landing, SCHEMAS["prediction_log"]), 3, every_s=0
    )
    try:
        query.processAllAvailable()
        assert query.lastProgress.stateOperators[0].numShufflePartitions == 3
        (landing / "1").write(table("prediction_log", [make_prediction(1)]))
        query.processAllAvailable()
        assert to_sorted_tuples(job.read()) == [("urgent", 2, 1.0)]
    finally:
        query.stop()
    assert spark.conf.getAll == original_conf


def test_sink_compaction_preserves_rows(table, root):
    append_sink = AppendSink(root / "appended", merge_every=2)
    upsert_sink = UpsertSink(root / "upserted", ["is_final"], merge_every=2)
    tick_sink = TickSink(root / "ticks", merge_every=2)
    for n in range(7):
        df = table(
            "is_final boolean, n int",
            [dict(is_final=True, n=n), dict(is_final=False, n=n)],
        )
        for sink in (append_sink, upsert_sink, tick_sink):
            sink.write(df, n)
        assert to_sorted_tuples(upsert_sink.read()) == [(False, n), (True, n)]
    assert_rows_equal(
        append_sink.read(), [(flag, n) for flag in (True, False) for n in range(7)]
    )
    assert_rows_equal(tick_sink.read(), [(False, 6), *((True, n) for n in range(7))])
    assert (
        len({path.rsplit("/", 1)[0] for path in append_sink.read().inputFiles()}) == 3
    )
    obsolete = [
        int(Path(part.path).name.partition("-")[0])
        for part in tick_sink.obsolete_folders()
    ]
    assert obsolete == [0, 1, 2, 4]

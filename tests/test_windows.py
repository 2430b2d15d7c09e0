"""Panels and alerts must minimize shuffling while matching a naive per-window aggregation."""

import math
import random
import re
from collections import defaultdict

import pytest

from tests.builders import make_prediction, make_request
from tests.support import assert_rows_equal, at, to_sorted_tuples
from wardflow.functions.histogram import DURATION_BUCKETS
from wardflow.jobs import monitoring
from wardflow.operators import alerts, panels, windows
from wardflow.operators.frames import union_all
from wardflow.sources.storage import materialize
from wardflow.sources.tables import SCHEMAS
from wardflow.streaming.feeds import read_file_stream
from wardflow.streaming.monitoring import PredictionPanels, RequestAlerts, RequestPanels

SLOTS_SCHEMA = """
    instance_name string, endpoint string, backend string, slot_end timestamp, n_requests bigint,
    n_4xx bigint, n_5xx bigint, n_slow bigint, latency array<bigint>, n_rated bigint,
    confidence_sum double, inference array<bigint>"""
DURATIONS = [None, math.nan, math.inf, -1.0, 0.0, 90_000.0, *DURATION_BUCKETS.bounds]
DURATIONS += [math.nextafter(bound, math.inf) for bound in DURATION_BUCKETS.bounds]


def make_edge_case_log():
    """Build rows for either log with duplicates, null keys and durations near each bucket bound."""
    rows = [
        make_prediction(
            7.5 * n - 60,
            duration_s=duration,
            inference_s=duration,
            instance_name=name,
            backend=name,
        )
        for n, duration in enumerate(DURATIONS)
        for name in ("a", None)
    ]
    return rows + rows[::3]


@pytest.mark.parametrize(
    ("operator", "keys"),
    [
        (panels.request_rate, "endpoint, block"),
        (panels.latency_quantiles, "endpoint, block"),
        (panels.error_rate, "block"),
        (panels.inference_p95, "backend, block"),
        (panels.confidence_drift, "instance_name, block"),
        (alerts.slow_ticks, "instance_name, endpoint, block"),
        (alerts.failing_ticks, "block"),
    ],
)
def test_windows_shuffle_partial_sums_per_tick_block(table, capsys, operator, keys):
    operator(table(SLOTS_SCHEMA, [dict(slot_end=at(15), n_rated=1)] * 2)).explain()
    plan = re.sub(r"#\d+L?", "", capsys.readouterr().out)
    assert re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan) == [keys]
    assert "partial_sum" in plan.partition("Exchange")[2]


@pytest.mark.parametrize(
    "window_s", [15, windows.SHORT_WINDOW_S, windows.LONG_WINDOW_S, 345]
)
def test_window_sums_handle_block_boundaries_gaps_and_null_keys(table, window_s):
    rng = random.Random(5)
    slots = [
        dict(
            instance_name=rng.choice(["a", "", None]),
            slot_end=day * 86_400 + 15 * rng.randrange(-60, 60),
            n_requests=rng.randrange(3),
        )
        for day in (-20_600, 0, 400)
        for _ in range(90)
    ]
    expected_sums = defaultdict(int)
    for slot in slots:
        for offset_s in range(0, window_s, 15):
            expected_sums[
                slot["instance_name"], at(slot["slot_end"] + offset_s)
            ] += slot["n_requests"]

    def sum_windows(rows):
        return windows.sum_sliding_windows(
            table(SLOTS_SCHEMA, rows), ["instance_name"], window_s, ["n_requests"]
        )

    rows = [slot | {"slot_end": at(slot["slot_end"])} for slot in slots]
    assert_rows_equal(
        sum_windows(rows), [(*key, total) for key, total in expected_sums.items()]
    )
    assert_rows_equal(sum_windows([]), [])


def test_window_with_only_null_durations_is_retained(table):
    log = table("request_log", [make_request(30, duration_s=None)] * 2)
    quantiles = panels.latency_quantiles(windows.request_slots(log, ["endpoint"]))
    assert_rows_equal(
        quantiles, [("/predict", at(s), 0, None, None, None) for s in (45, 60, 75, 90)]
    )


@pytest.mark.parametrize(
    ("job_class", "name", "exact_slots"),
    [
        (RequestPanels, "request_log", windows.request_slots),
        (PredictionPanels, "prediction_log", windows.prediction_slots),
        (RequestAlerts, "request_log", windows.request_slots),
    ],
)
def test_rounding_durations_preserves_slot_aggregates(
    table, root, job_class, name, exact_slots
):
    job = job_class(root)
    log = table(name, make_edge_case_log())
    slots = job.slots(log)
    assert_rows_equal(slots, exact_slots(log, job.slot_keys).select(*slots.columns))


@pytest.mark.parametrize(
    ("job_class", "name", "duration"),
    [
        (RequestPanels, "request_log", "duration_s"),
        (PredictionPanels, "prediction_log", "inference_s"),
        (RequestAlerts, "request_log", "duration_s"),
    ],
)
def test_stream_rounds_durations_before_shuffle(
    table, root, capsys, job_class, name, duration
):
    (root / "log").write(table(name, make_edge_case_log()))
    job_class(root / "job").catch_up(
        read_file_stream(root / "log", SCHEMAS[name]), 1
    ).explain()
    pre_shuffle_plan = capsys.readouterr().out.rpartition("Exchange")[2]
    assert f"THEN Infinity END AS {duration}" in pre_shuffle_plan


def test_stream_deduplicates_requests_by_id_and_exact_timestamp(table, root):
    log = [
        make_request(second, request_id=request_id)
        for request_id in (7, None)
        for second in (1, 1, 2)
    ]
    (root / "log").write(table("request_log", log))
    job = RequestPanels(root / "job")
    job.catch_up(read_file_stream(root / "log", SCHEMAS["request_log"]), 1)
    assert (
        to_sorted_tuples(job.read().filter("panel = 'request_rate'"), "panel_value")
        == [(4 / 60,)] * 4
    )


@pytest.mark.parametrize("is_empty", [False, True])
def test_dashboard_matches_panels_from_unrounded_rows(table, root, is_empty):
    log = [
        *make_edge_case_log(),
        make_prediction(14.999999),
        make_prediction(-20_600 * 86_400 - 0.5),
    ]
    log += [
        make_prediction(0, **{name: None}) for name in ("ts", "endpoint", "predicted")
    ]
    log += [
        make_prediction(second, request_id=request_id)
        for request_id in (-7, None)
        for second in (1, 2)
    ]
    logs = [
        table(name, [] if is_empty else log)
        for name in ("request_log", "prediction_log")
    ]
    requests = windows.request_slots(logs[0], ["endpoint"])
    predictions = windows.prediction_slots(
        logs[1], ["instance_name", "backend", "predicted"]
    )
    expected_panels = [
        panels.request_series(requests),
        panels.prediction_series(predictions),
        panels.class_mix_series(predictions),
    ]
    assert_rows_equal(
        monitoring.publish_panels(*logs, root), union_all(expected_panels)
    )


def test_dashboard_rounds_before_shuffle_and_deduplicates_by_request_id(
    table, root, capsys, monkeypatch
):
    def explain_and_materialize(slots):
        if "latency" in slots.columns:
            slots.explain()
        return materialize(slots)

    monkeypatch.setattr(monitoring, "materialize", explain_and_materialize)
    rows = [make_request(second, request_id=7) for second in (1, 100)]
    log = (root / "log").write(table("request_log", rows))
    dashboard = monitoring.publish_panels(
        log, table("prediction_log", []), root / "panels"
    )
    assert (
        to_sorted_tuples(dashboard.filter("panel = 'request_rate'"), "panel_value")
        == [(1 / 60,)] * 4
    )
    pre_shuffle_plan = capsys.readouterr().out.rpartition("Exchange")[2]
    assert (
        "THEN Infinity END AS duration_s" in pre_shuffle_plan
        and " AS ts#" in pre_shuffle_plan
    )


@pytest.mark.parametrize("is_empty", [False, True])
def test_streaming_alert_states_do_not_recompute_window_sums(
    table, root, capsys, monkeypatch, is_empty
):
    job = RequestAlerts(root)
    original_states = alerts.states
    log = [
        *make_edge_case_log(),
        *(make_request(0, status_code=503, endpoint=None) for _ in range(9)),
    ]
    slots = job.slots(table("request_log", [] if is_empty else log))

    def explain_and_compute_states(true_ticks):
        true_ticks.explain()
        return original_states(true_ticks)

    monkeypatch.setattr(alerts, "states", explain_and_compute_states)
    job.store(slots, 0)
    plan = capsys.readouterr().out
    assert "FileScan" in plan and "Exchange" not in plan
    assert job.read().isEmpty() == is_empty
    assert_rows_equal(job.read(), original_states(alerts.request_ticks(slots)))


@pytest.mark.parametrize("window_s", [windows.SHORT_WINDOW_S, windows.LONG_WINDOW_S])
def test_gather_mode_preserves_window_sums_across_spans_gaps_and_nulls(table, window_s):
    rows = [
        dict(instance_name=name, slot_end=at(hour * 3_600 + second), n_requests=count)
        for name, count in [("a", 1), ("a", 1), ("", None), (None, 0), (None, 3)]
        for hour in (-500_000, 0, 1, 9_000)
        for second in (-315, -300, -285, -60, -45, -15, 0, 15, 1_800)
    ]
    rows.append(dict(instance_name="a", slot_end=None, n_requests=1))

    def sum_windows(rows, gather):
        slots = table(SLOTS_SCHEMA, rows)
        return windows.sum_sliding_windows(
            slots, ["instance_name"], window_s, ["n_requests"], gather=gather
        )

    assert_rows_equal(sum_windows(rows, gather=True), sum_windows(rows, gather=False))
    assert_rows_equal(sum_windows([], gather=True), [])


def get_shuffle_keys(df):
    plan = re.sub(r"#\d+L?", "", df._jdf.queryExecution().executedPlan().toString())
    return re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan)


def test_dashboard_shuffles_confidence_slots_once_by_span(table, root, monkeypatch):
    monkeypatch.setattr(monitoring.Table, "replace", lambda _, df: df)
    logs = [
        table(name, make_edge_case_log()) for name in ("request_log", "prediction_log")
    ]
    shuffle_keys = get_shuffle_keys(monitoring.publish_panels(*logs, root))
    assert [keys for keys in shuffle_keys if "instance_name" in keys] == [
        "instance_name, span"
    ]


def test_streaming_alerts_shuffle_latency_slots_once_by_span(table, root, monkeypatch):
    job = RequestAlerts(root)
    original_request_ticks = alerts.request_ticks
    shuffle_keys = []

    def record_shuffle_keys(slots, **kwargs):
        ticks = original_request_ticks(slots, **kwargs)
        shuffle_keys.extend(get_shuffle_keys(ticks))
        return ticks

    monkeypatch.setattr(alerts, "request_ticks", record_shuffle_keys)
    job.store(job.slots(table("request_log", make_edge_case_log())), 0)
    assert [keys for keys in shuffle_keys if "endpoint" in keys] == [
        "instance_name, endpoint, span"
    ]

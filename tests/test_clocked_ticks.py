"""Test that wall-clock time finalizes ticks on an idle stream and published ticks never change."""

import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.builders import make_probe, make_request
from tests.support import assert_rows_equal, at, to_sorted_tuples
from wardflow.operators import panels
from wardflow.sources.storage import Location
from wardflow.sources.tables import SCHEMAS
from wardflow.streaming.feeds import read_file_stream
from wardflow.streaming.monitoring import DownNotifications, RequestPanels

OUTAGE_TRANSITIONS = [(15, "pending"), (45, "firing"), (75, "inactive")]


def make_outage_probes(start=0):
    return [make_probe(start + second, False) for second in range(0, 60, 5)]


def get_state_transitions(job, start=0):
    rows = to_sorted_tuples(job.read(), "tick", "alert_state")
    return [((tick - at(start)).total_seconds(), state) for tick, state in rows]


def test_clock_advance_resolves_outage_and_late_probe_cannot_reopen_it(table, root):
    job = DownNotifications(root)
    job.store(job.slots(table("heartbeats", make_outage_probes())), 0)
    job.advance(at(74))
    assert get_state_transitions(job) == OUTAGE_TRANSITIONS[:2]
    job.advance(at(75))
    job.advance(at(10))
    assert get_state_transitions(job := DownNotifications(root)) == OUTAGE_TRANSITIONS

    job.store(
        job.slots(
            table(
                "heartbeats",
                [make_probe(65, False), make_probe(80, False), make_probe(95)],
            )
        ),
        1,
    )
    assert get_state_transitions(job) == [*OUTAGE_TRANSITIONS, (90, "pending")]


def test_clock_advance_respects_allowed_lateness_and_converges_to_batch_result(
    table, root
):
    job = RequestPanels(root)
    slots_df = job.slots(
        table("request_log", [make_request(second, 0) for second in (1, 2, 20)])
    )
    job.store(slots_df, 0)
    job.advance(at(59))
    assert set(to_sorted_tuples(job.read(final_only=True), "tick")) == {(at(15),)}
    job.advance(at(600))
    assert_rows_equal(job.read(final_only=True), panels.request_series(slots_df))


def test_clock_does_not_advance_until_failed_batch_is_replayed(
    table, root, monkeypatch
):
    def raise_storage_error(*_):
        raise OSError("made-up storage failure")

    job = DownNotifications(root)
    slots_df = job.slots(table("heartbeats", make_outage_probes()))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Location, "write_note", raise_storage_error)
        job.store(slots_df, 0)
    job.advance(at(600))
    assert get_state_transitions(job) == OUTAGE_TRANSITIONS[:2]
    job.store(slots_df, 0)
    job.advance(at(600))
    assert get_state_transitions(job) == OUTAGE_TRANSITIONS


def test_running_job_processes_backlog_then_finalizes_ticks_by_wall_clock(table, root):
    backlog_start = -3_650 * 86_400
    landing = root / "landing"
    job = DownNotifications(root / "job")
    landing.write(table("heartbeats", make_outage_probes(backlog_start)).coalesce(1))
    query = job.start(read_file_stream(landing, SCHEMAS["heartbeats"]), 1, every_s=1)
    with ThreadPoolExecutor(1) as pool:
        clock_future = pool.submit(job.keep_time, query, 30)
        deadline = time.monotonic() + 120
        try:
            query.processAllAvailable()
            while (
                get_state_transitions(job, backlog_start) != OUTAGE_TRANSITIONS
                and time.monotonic() < deadline
            ):
                time.sleep(0.2)
        finally:
            query.stop()
    clock_future.result()
    assert get_state_transitions(job, backlog_start) == OUTAGE_TRANSITIONS

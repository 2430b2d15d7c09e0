"""DuckDB reference SQL for the run history queries."""

from wardflow.plans.latency_sql import round_half_even

_EVENT_CTES = """
ordered AS (
    SELECT *, row_number() OVER (ORDER BY ts, event_id) AS place
    FROM (SELECT DISTINCT * FROM run_events)),
trained AS (
    SELECT *, count(*) OVER w AS n_attempts FROM ordered
    WHERE event_type = 'trained' AND model_name IS NOT NULL
    WINDOW w AS (PARTITION BY run_id, model_name) QUALIFY place = max(place) OVER w),
evaluated AS (
    SELECT * FROM ordered WHERE event_type = 'evaluated'
    QUALIFY place = max(place) OVER (PARTITION BY run_id))"""

RUN_RECORDS = f"""
WITH {_EVENT_CTES}
SELECT run_id, t.model_name, t.ts AS trained_at, t.fit_s, t.size_kb, t.n_train, n_attempts,
       CASE WHEN t.model_name = 'logreg' AND e.place > t.place THEN e.val_score END AS macro_f1_val
FROM trained t LEFT JOIN evaluated e USING (run_id)"""

RELEASED_RUNS = f"""
WITH {_EVENT_CTES},
released AS (
    SELECT run_id, t.place AS trained_place FROM trained t JOIN evaluated e USING (run_id)
    WHERE t.model_name = 'logreg' AND e.place > t.place
      AND {round_half_even("e.val_score", 4)} >= coalesce(e.min_score, 0.5)),
variants AS (
    SELECT run_id, ts, CASE WHEN event_type = 'exported' AND place > trained_place
                            THEN coalesce(backend, 'fp64') ELSE 'fp64' END AS variant
    FROM ordered JOIN released USING (run_id))
SELECT run_id, string_agg(DISTINCT variant, ',' ORDER BY variant) AS backends,
       max(ts) AS released_at, lead(max(ts)) OVER (ORDER BY max(ts), run_id) AS replaced_at,
       replaced_at IS NULL AS is_latest
FROM variants GROUP BY run_id"""

LATENCY_BY_RELEASE = f"""
WITH spans AS ({RELEASED_RUNS}),
pooled AS (
    SELECT run_id, backend, released_at, count(DISTINCT bench_id) AS n_benchmarks,
           count(*) AS n_calls, list(latency_ns ORDER BY latency_ns) AS sorted
    FROM (SELECT DISTINCT * FROM bench_samples WHERE stage = 'predict' AND seq >= 200)
    JOIN spans ON started_at >= released_at AND coalesce(started_at < replaced_at, true)
    GROUP BY 1, 2, 3),
ranked AS (
    SELECT * EXCLUDE (sorted), sorted[n_calls // 2 + 1] / 1e6 AS p50_ms,
           sorted[n_calls * 95 // 100 + 1] / 1e6 AS p95_ms
    FROM pooled)
SELECT *, lag(run_id) OVER earlier AS previous_run_id,
       p95_ms - lag(p95_ms) OVER earlier AS p95_change_ms,
       (SELECT arg_min(p95_ms, released_at) FROM ranked WHERE backend = 'fp64') / p95_ms
           AS speedup_vs_baseline
FROM ranked WINDOW earlier AS (PARTITION BY backend ORDER BY released_at)"""

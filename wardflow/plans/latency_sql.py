"""DuckDB reference SQL for the latency queries."""

# Bucket upper bounds, in seconds, for the service's duration histograms.
LATENCY_BUCKET_BOUNDS = """[0.00005, 0.0001, 0.00025, 0.0005, 0.001, 0.0025, 0.005, 0.01, 0.025, 0.05,
    0.1, 0.25, 0.5, 1]::DOUBLE[]"""

REQUESTS = "(SELECT DISTINCT * FROM request_log WHERE endpoint <> '/metrics')"
ANSWERED_REQUESTS = f"(SELECT * FROM {REQUESTS} WHERE status_code IS NOT NULL)"
SUCCESSFUL_PREDICTIONS = (
    "(SELECT DISTINCT * FROM prediction_log WHERE outcome = 'success')"
)


def round_half_even(value: str, digits: int) -> str:
    return f"round_even(round(({value}) * 1e{digits}, 6), 0) / 1e{digits}"


def interpolate_quantile(values: str, quantile: str) -> str:
    """Build SQL that estimates a quantile of a list of durations by bucket interpolation."""
    return f"""(
    SELECT CASE WHEN upper_bound IS NULL THEN 1
                ELSE lower_bound + (upper_bound - lower_bound) * (target - below) / (upto - below)
           END
    FROM (SELECT i, ({LATENCY_BUCKET_BOUNDS})[i] AS upper_bound,
                 coalesce(({LATENCY_BUCKET_BOUNDS})[i - 1], 0) AS lower_bound,
                 ({quantile})::DOUBLE * len({values}) AS target,
                 len(list_filter({values}, lambda v: i = 15 OR v <= upper_bound)) AS upto,
                 len(list_filter({values}, lambda v: i > 1 AND v <= lower_bound)) AS below
          FROM range(1, 16) t(i))
    WHERE upto >= target ORDER BY i LIMIT 1)"""


def _percentile(value: str, percent: int | str) -> str:
    return f"list({value} ORDER BY {value})[count(*) * {percent} // 100 + 1]"


_TIMED_CALLS = "(SELECT DISTINCT * FROM bench_samples WHERE seq >= 200)"
_STATISTICS = f"""count(*) AS n_calls,
    {round_half_even(_percentile("latency_ns", 50) + " / 1e6", 4)} AS p50_ms,
    {round_half_even(_percentile("latency_ns", 95) + " / 1e6", 4)} AS p95_ms,
    {round_half_even(_percentile("latency_ns", 99) + " / 1e6", 4)} AS p99_ms,
    {round_half_even("avg(latency_ns) / 1e6", 4)} AS mean_ms,
    {round_half_even("stddev_samp(latency_ns) / 1e6", 4)} AS sd_ms"""

LATENCY_BY_RUN = f"""
WITH series AS (SELECT bench_id, stage, backend, {_STATISTICS} FROM {_TIMED_CALLS} GROUP BY 1, 2, 3)
SELECT series.*, {round_half_even("baseline.p95_ms / nullif(series.p95_ms, 0)", 2)} AS speedup_p95
FROM series LEFT JOIN (SELECT * FROM series WHERE stage = 'predict' AND backend = 'fp64') baseline
USING (bench_id, stage)"""

POOLED_LATENCY = f"""
SELECT stage, backend, count(DISTINCT bench_id) AS n_runs, {_STATISTICS}
FROM {_TIMED_CALLS} GROUP BY 1, 2"""

STAGE_SHARES = f"""
WITH medians AS (
    SELECT bench_id, stage, backend, {_percentile("latency_ns", 50)} / 1e6 AS ms
    FROM {_TIMED_CALLS} GROUP BY 1, 2, 3)
SELECT t.bench_id, t.backend, t.ms AS total_ms, v.ms AS vectorize_ms, c.ms AS classify_ms,
       v.ms / t.ms AS vectorize_share, c.ms / t.ms AS classify_share,
       (t.ms - v.ms - c.ms) / t.ms AS overhead_share, b.ms / c.ms AS classify_speedup
FROM medians t
LEFT JOIN medians v ON (v.bench_id, v.stage, v.backend) = (t.bench_id, 'vectorize', 'shared')
LEFT JOIN medians c ON (c.bench_id, c.stage, c.backend) = (t.bench_id, 'classify', t.backend)
LEFT JOIN medians b ON (b.bench_id, b.stage, b.backend) = (t.bench_id, 'classify', 'fp64')
WHERE t.stage = 'predict'"""

LOAD_TEST_STATISTICS = f"""
SELECT test_id, backend, count(*) AS n_requests,
       count(*) FILTER (status_code IS DISTINCT FROM 200) AS n_errors,
       {round_half_even("n_errors / n_requests", 4)} AS error_rate,
       {round_half_even(_percentile("latency_ms", 50), 3)} AS p50_ms,
       {round_half_even(_percentile("latency_ms", 95), 3)} AS p95_ms,
       {round_half_even(_percentile("latency_ms", 99), 3)} AS p99_ms,
       {round_half_even("avg(latency_ms)", 3)} AS mean_ms
FROM load_samples GROUP BY 1, 2"""

MODEL_TIME_UNDER_LOAD = f"""
WITH tests AS (
    SELECT test_id, instance_name, count(*) AS n_requests,
           {_percentile("latency_ms", 95)} AS client_p95_ms,
           min(sent_at) AS first_at, max(sent_at) + INTERVAL 10 SECOND AS last_at
    FROM load_samples GROUP BY 1, 2),
covered AS (
    SELECT test_id, t.instance_name, n_requests, client_p95_ms, count(inference_s) AS n_predictions,
           list(inference_s) FILTER (inference_s IS NOT NULL) AS times
    FROM tests t LEFT JOIN {SUCCESSFUL_PREDICTIONS} p
      ON p.instance_name = t.instance_name AND p.ts BETWEEN first_at AND last_at
    GROUP BY ALL)
SELECT * EXCLUDE (times), 1000 * {interpolate_quantile("times", "0.95")} AS inference_p95_ms FROM covered"""

_INTERVALS_CTE = f"""
intervals AS (
    SELECT *, ts - to_microseconds(round(duration_s * 1e6)::BIGINT) AS started_at
    FROM {REQUESTS})"""

REQUESTS_IN_FLIGHT = f"""
WITH {_INTERVALS_CTE}
SELECT endpoint, changed_at,
       (sum(sum(step)) OVER (PARTITION BY endpoint ORDER BY changed_at))::BIGINT AS n_active
FROM (SELECT endpoint, started_at AS changed_at, 1 AS step FROM intervals
      UNION ALL SELECT endpoint, ts, -1 FROM intervals)
GROUP BY 1, 2 HAVING sum(step) <> 0"""

LATENCY_BY_REQUESTS_IN_FLIGHT = f"""
WITH {_INTERVALS_CTE},
measured AS (
    SELECT a.request_id, a.duration_s, count(b.request_id) - (a.started_at < a.ts)::INT AS in_flight
    FROM intervals a LEFT JOIN intervals b
      ON a.instance_name = b.instance_name AND b.started_at <= a.started_at AND a.started_at < b.ts
    WHERE a.endpoint = '/predict' AND a.status_code = 200
    GROUP BY a.request_id, a.duration_s, a.started_at, a.ts)
SELECT in_flight, count(*) AS n_requests, avg(duration_s) AS mean_s,
       {_percentile("duration_s", 95)} AS p95_s
FROM measured GROUP BY 1"""

HTTP_OVERHEAD = f"""
WITH model_times AS (
    SELECT request_id, sum(inference_s) AS model_s, arg_min(backend, pos) AS backend, count(*) AS n
    FROM {SUCCESSFUL_PREDICTIONS} WHERE inference_s IS NOT NULL GROUP BY 1)
SELECT endpoint, backend, count(*) AS n_requests, sum(n)::BIGINT AS n_texts,
       avg(duration_s) AS mean_total_s, avg(model_s) AS mean_model_s,
       avg(duration_s - model_s) AS mean_overhead_s,
       {_percentile("duration_s - model_s", 95)} AS p95_overhead_s
FROM (SELECT DISTINCT * FROM request_log WHERE status_code = 200)
JOIN model_times USING (request_id)
GROUP BY 1, 2"""

HOURLY_LATENCY_SLO = f"""
SELECT endpoint, to_timestamp(floor(epoch(ts) / 3600) * 3600) AS hour_start, count(*) AS n_requests,
       count(*) FILTER (duration_s > 0.1) AS n_slow, {_percentile("duration_s", 95)} AS p95_s,
       p95_s < 0.1 AS met
FROM {ANSWERED_REQUESTS} GROUP BY 1, 2"""

BUCKET_QUANTILE_ERRORS = f"""
WITH backends AS (
    SELECT backend, pct, count(*) AS n_values, {_percentile("inference_s", "pct")} AS exact_s,
           list(inference_s) AS times
    FROM {SUCCESSFUL_PREDICTIONS}, (VALUES (50), (95), (99)) p(pct) WHERE inference_s IS NOT NULL GROUP BY 1, 2)
SELECT *, bucket_s / nullif(exact_s, 0) AS ratio
FROM (SELECT * EXCLUDE (times), {interpolate_quantile("times", "pct / 100")} AS bucket_s FROM backends)"""

BACKEND_RANK_TESTS = f"""
WITH calls AS {_TIMED_CALLS},
pairs AS (
    SELECT bench_id, stage, a.backend AS backend_a, b.backend AS backend_b,
           count(DISTINCT a.seq) AS n_a, count(DISTINCT b.seq) AS n_b,
           sum(1 + sign(a.latency_ns - b.latency_ns)) / 2 AS u_statistic
    FROM calls a JOIN calls b USING (bench_id, stage) WHERE a.backend < b.backend GROUP BY ALL),
ties AS (
    SELECT bench_id, stage, backend_a, backend_b, sum(t) AS n, sum(t * t * t - t) AS tied
    FROM (SELECT bench_id, stage, backend_a, backend_b, latency_ns, count(*) AS t
          FROM pairs JOIN calls USING (bench_id, stage)
          WHERE backend IN (backend_a, backend_b) GROUP BY ALL)
    GROUP BY ALL)
SELECT pairs.*, u_statistic / (n_a * n_b) AS share_a_slower,
       (u_statistic - n_a * n_b / 2)
           / nullif(sqrt(n_a * n_b / 12 * (n + 1 - tied / (n * (n - 1)))), 0) AS z_score,
       CASE WHEN z_score < -1.96 THEN backend_a WHEN z_score > 1.96 THEN backend_b END AS faster
FROM pairs JOIN ties USING (bench_id, stage, backend_a, backend_b)"""

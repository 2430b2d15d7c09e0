"""DuckDB reference SQL for the monitoring queries."""

from wardflow.plans.latency_sql import (
    ANSWERED_REQUESTS,
    REQUESTS,
    LATENCY_BUCKET_BOUNDS,
    SUCCESSFUL_PREDICTIONS,
    interpolate_quantile,
)


def _explode_windows(relation: str, window_s: int) -> str:
    """Build a subquery that emits each row once per sliding window, with a 15-second slide."""
    return f"""(
    SELECT *, to_timestamp((floor(epoch(ts) / 15) + step) * 15) AS tick
    FROM {relation}, generate_series(1, {window_s // 15}) s(step))"""


def _build_alert_states_sql(
    active_ticks_sql: str, partition_keys: str, pending_s: int
) -> str:
    return f"""
SELECT * EXCLUDE (is_start),
       max(CASE WHEN is_start THEN tick END) OVER (PARTITION BY {partition_keys} ORDER BY tick)
           AS active_since,
       CASE WHEN epoch(tick) - epoch(active_since) >= {pending_s} THEN 'firing' ELSE 'pending' END
           AS alert_state
FROM (SELECT *, lag(epoch(tick)) OVER (PARTITION BY {partition_keys} ORDER BY tick)
                IS DISTINCT FROM epoch(tick) - 15 AS is_start
      FROM ({active_ticks_sql}))"""


REQUEST_TOTALS = f"""
SELECT endpoint, http_method, status_code, count(*) AS n_requests FROM {ANSWERED_REQUESTS} GROUP BY ALL"""

_ERRORS = f"""(
    SELECT *, CASE WHEN status_code IS NULL THEN 'unhandled'
                   WHEN status_code < 500 THEN 'client' ELSE 'server' END AS error_kind
    FROM {REQUESTS} WHERE coalesce(status_code, 400) >= 400)"""

ERROR_TOTALS = f"SELECT error_kind, count(*) AS n_errors FROM {_ERRORS} GROUP BY 1"

PREDICTION_TOTALS = """
SELECT endpoint, predicted, outcome, count(DISTINCT (request_id, pos)) AS n_predictions,
       count(DISTINCT request_id) AS n_calls
FROM prediction_log GROUP BY ALL"""

MIX_BY_VERSION = f"""
SELECT model_version, backend, predicted, count(*) AS n_predictions,
       count(*) / sum(count(*)) OVER (PARTITION BY model_version, backend) AS share,
       avg(confidence) AS mean_confidence
FROM {SUCCESSFUL_PREDICTIONS} GROUP BY 1, 2, 3"""

LAST_SERVED_MODELS = """
SELECT instance_name, backend, model_version, ts AS last_seen,
       model_version IN (SELECT model_version FROM model_store WHERE slot = 'current') AS is_current
FROM prediction_log
QUALIFY row_number() OVER (PARTITION BY instance_name ORDER BY (ts, request_id, pos) DESC) = 1"""

HISTOGRAM_BUCKETS = f"""
WITH observed AS (
    SELECT 'latency' AS metric, endpoint AS series, duration_s AS v FROM {ANSWERED_REQUESTS}
    UNION ALL SELECT 'inference', backend, inference_s FROM {SUCCESSFUL_PREDICTIONS}
    UNION ALL SELECT 'confidence', 'all', confidence FROM {SUCCESSFUL_PREDICTIONS}),
buckets AS (
    SELECT metric, unnest(range(len(bounds) + 1))::INT AS bucket_no, unnest(bounds) AS upper_bound
    FROM (VALUES ('latency', {LATENCY_BUCKET_BOUNDS}), ('inference', {LATENCY_BUCKET_BOUNDS}),
                 ('confidence', [0.5, 0.6, 0.7, 0.8, 0.9, 0.95, 0.99, 1])) b(metric, bounds))
SELECT metric, series, bucket_no, upper_bound,
       count(*) FILTER (upper_bound IS NULL OR v <= upper_bound) AS n_cumulative,
       count(*) AS n_values, sum(v) AS value_sum
FROM observed JOIN buckets USING (metric) WHERE v IS NOT NULL GROUP BY 1, 2, 3, 4"""

LABELLED_SERIES = f"""
SELECT instance_name, metric, labels, sum(amount) AS metric_value
FROM (
    SELECT instance_name, 'errors_total' AS metric, error_kind AS labels, 1::DOUBLE AS amount
    FROM {_ERRORS}
    UNION ALL SELECT instance_name, 'requests_total',
                     concat_ws('|', endpoint, http_method, status_code), 1 FROM {ANSWERED_REQUESTS}
    UNION ALL SELECT instance_name, 'latency_count', endpoint, 1 FROM {ANSWERED_REQUESTS}
    UNION ALL SELECT instance_name, 'latency_sum', endpoint, duration_s FROM {ANSWERED_REQUESTS}
    UNION ALL SELECT instance_name, 'predictions_total',
                     concat_ws('|', endpoint, predicted, outcome), 1
              FROM (SELECT DISTINCT * FROM prediction_log)
    UNION ALL SELECT instance_name, 'inference_count', backend, 1 FROM {SUCCESSFUL_PREDICTIONS}
              WHERE inference_s IS NOT NULL
    UNION ALL SELECT instance_name, 'inference_sum', backend, inference_s FROM {SUCCESSFUL_PREDICTIONS}
    UNION ALL SELECT instance_name, 'confidence_count', '', 1 FROM {SUCCESSFUL_PREDICTIONS}
              WHERE confidence IS NOT NULL
    UNION ALL SELECT instance_name, 'confidence_sum', '', confidence FROM {SUCCESSFUL_PREDICTIONS})
WHERE amount IS NOT NULL GROUP BY ALL"""

COUNTER_INCREASE_BY_MINUTE = """
WITH probes AS (SELECT DISTINCT * FROM heartbeats),
readings AS (
    SELECT instance_name, ts, requests_total
           - lag(requests_total) OVER (PARTITION BY instance_name ORDER BY ts) AS rise
    FROM probes WHERE is_up AND requests_total IS NOT NULL)
SELECT instance_name, to_timestamp(floor(epoch(ts) / 60) * 60) AS minute_start,
       count(*) AS n_probes, count(*) FILTER (is_up) AS n_up,
       coalesce(sum(CASE WHEN rise < 0 THEN requests_total ELSE rise END), 0)::BIGINT AS increase,
       count(*) FILTER (rise < 0) AS n_resets, increase / 60 AS per_second
FROM probes LEFT JOIN readings USING (instance_name, ts) GROUP BY 1, 2"""

REQUESTS_PER_SECOND = f"""
SELECT endpoint, tick, count(*) AS n_requests, count(*) / 60 AS per_second
FROM {_explode_windows(ANSWERED_REQUESTS, 60)} GROUP BY 1, 2"""

WINDOWED_LATENCY = f"""
SELECT endpoint, tick, len(times) AS n_requests, {interpolate_quantile("times", "0.5")} AS p50_s,
       {interpolate_quantile("times", "0.95")} AS p95_s, {interpolate_quantile("times", "0.99")} AS p99_s
FROM (SELECT endpoint, tick, list(duration_s) AS times
      FROM {_explode_windows(ANSWERED_REQUESTS, 60)} GROUP BY 1, 2)"""

WINDOWED_ERROR_SHARES = f"""
SELECT tick, count(*) AS n_requests,
       100 * avg((status_code BETWEEN 400 AND 499)::INT) AS pct_4xx,
       100 * avg((status_code BETWEEN 500 AND 599)::INT) AS pct_5xx
FROM {_explode_windows(ANSWERED_REQUESTS, 60)} GROUP BY 1"""

WINDOWED_MODEL_TIME = f"""
SELECT backend, tick, len(times) AS n_predictions, {interpolate_quantile("times", "0.95")} AS p95_s
FROM (SELECT backend, tick, list(inference_s) AS times
      FROM {_explode_windows(SUCCESSFUL_PREDICTIONS, 60)} WHERE inference_s IS NOT NULL GROUP BY 1, 2)"""

WINDOWED_CONFIDENCE = f"""
SELECT instance_name, tick, count(*) AS n_predictions, avg(confidence) AS mean_confidence
FROM {_explode_windows(SUCCESSFUL_PREDICTIONS, 300)} WHERE confidence IS NOT NULL GROUP BY 1, 2"""

RUNNING_CLASS_COUNTS = f"""
SELECT predicted, tick,
       (sum(count(*)) OVER (PARTITION BY predicted ORDER BY tick))::BIGINT AS n_predictions
FROM {_explode_windows(SUCCESSFUL_PREDICTIONS, 15)} GROUP BY 1, 2"""

WINDOWED_PANELS = f"""
SELECT 'request_rate' AS panel, endpoint AS series, tick, per_second AS panel_value
FROM ({REQUESTS_PER_SECOND})
UNION ALL SELECT 'latency_quantiles', endpoint || unnest(['|p50', '|p95', '|p99']), tick,
                 unnest([p50_s, p95_s, p99_s]) FROM ({WINDOWED_LATENCY})
UNION ALL SELECT 'error_rate', unnest(['4xx', '5xx']), tick, unnest([pct_4xx, pct_5xx])
          FROM ({WINDOWED_ERROR_SHARES})
UNION ALL SELECT 'inference_p95', backend, tick, p95_s FROM ({WINDOWED_MODEL_TIME})
UNION ALL SELECT 'confidence_drift', instance_name, tick, mean_confidence
          FROM ({WINDOWED_CONFIDENCE})"""

ALL_PANELS = f"""{WINDOWED_PANELS}
UNION ALL SELECT 'predicted_mix', * FROM ({RUNNING_CLASS_COUNTS})"""

LATENCY_ALERT_STATES = _build_alert_states_sql(
    f"""SELECT instance_name, endpoint, tick, count(*) AS n_requests,
               count(*) FILTER (duration_s > 0.1) AS n_slow
        FROM {_explode_windows(ANSWERED_REQUESTS, 60)} GROUP BY 1, 2, 3 HAVING 20 * n_slow > n_requests""",
    "instance_name, endpoint",
    60,
)

ERROR_ALERT_STATES = _build_alert_states_sql(
    f"""SELECT tick, count(*) AS n_requests,
               count(*) FILTER (status_code BETWEEN 500 AND 599) AS n_5xx
        FROM {_explode_windows(ANSWERED_REQUESTS, 300)} GROUP BY 1 HAVING 20 * n_5xx > n_requests""",
    "'fleet'",
    120,
)

DOWN_ALERT_STATES = _build_alert_states_sql(
    f"""SELECT instance_name, tick FROM {_explode_windows("heartbeats", 15)}
        GROUP BY 1, 2 HAVING NOT arg_max(is_up, ts)""",
    "instance_name",
    30,
)

REQUEST_ALERT_STATES = f"""
SELECT 'latency' AS rule_name, instance_name, endpoint, tick, 'warning' AS severity, active_since,
       alert_state
FROM ({LATENCY_ALERT_STATES})
UNION ALL SELECT 'errors', '', '', tick, 'critical', active_since, alert_state
FROM ({ERROR_ALERT_STATES})"""

FIRED_EPISODES = f"""
SELECT rule_name, instance_name, endpoint, active_since, severity, min(tick) AS fired_at,
       max(tick) + INTERVAL 15 SECOND AS resolved_at, count(*) AS n_firing_ticks
FROM ({REQUEST_ALERT_STATES}
      UNION ALL SELECT 'down', instance_name, '', tick, 'critical', active_since, alert_state
      FROM ({DOWN_ALERT_STATES}))
WHERE alert_state = 'firing' GROUP BY ALL"""

HEARTBEAT_GAPS = """
WITH probes AS (
    SELECT instance_name, ts, lead(ts) OVER (PARTITION BY instance_name ORDER BY ts) AS back_at,
           max(ts) OVER () AS newest
    FROM heartbeats),
ticks AS (
    SELECT *, to_timestamp(15 * unnest(generate_series(
        floor(epoch(ts) / 15)::BIGINT, floor(epoch(coalesce(back_at, newest)) / 15)::BIGINT
    ))) AS tick
    FROM probes)
SELECT instance_name, min(tick) AS fired_at, ts AS last_seen, back_at, count(*) AS n_silent_ticks
FROM ticks WHERE ts < tick - INTERVAL 30 SECOND GROUP BY ALL"""

CONFIDENCE_DRIFT_ONSETS = f"""
WITH steps AS (
    SELECT *, avg(confidence) OVER (PARTITION BY model_version) - confidence - 0.05 AS step,
           row_number() OVER (PARTITION BY instance_name ORDER BY ts, request_id, pos) AS n
    FROM {SUCCESSFUL_PREDICTIONS} WHERE confidence IS NOT NULL),
sums AS (SELECT *, sum(step) OVER (PARTITION BY instance_name ORDER BY n) AS total FROM steps),
scores AS (
    SELECT *, total - least(0, min(total) OVER (PARTITION BY instance_name ORDER BY n)) AS score
    FROM sums),
alarms AS (
    SELECT *, min(n) FILTER (score > 5) OVER (PARTITION BY instance_name) AS alarm FROM scores),
onsets AS (
    SELECT *, 1 + coalesce(
        max(n) FILTER (score = 0 AND n < alarm) OVER (PARTITION BY instance_name), 0) AS onset
    FROM alarms)
SELECT instance_name, count(*) AS n_predictions,
       min(ts) FILTER (n = onset AND alarm IS NOT NULL) AS onset_at,
       min(ts) FILTER (n = alarm) AS alarm_at,
       max(score) AS peak_score, arg_max(score, n) AS final_score
FROM onsets GROUP BY 1"""

"""DuckDB reference SQL for the streaming queries' output after all input is processed."""

from wardflow.plans.corpus_sql import SILVER_TEXTS
from wardflow.plans.latency_sql import (
    ANSWERED_REQUESTS,
    LATENCY_BUCKET_BOUNDS,
    SUCCESSFUL_PREDICTIONS,
)
from wardflow.plans.monitoring_sql import (
    DOWN_ALERT_STATES,
    REQUEST_ALERT_STATES,
    WINDOWED_PANELS,
)


def _exclude_late_rows(query: str) -> str:
    on_time_filter = "WHERE logged_at <= ts + INTERVAL 30 SECOND"
    return f"""
WITH request_log AS (SELECT * FROM request_log {on_time_filter}),
prediction_log AS (SELECT * FROM prediction_log {on_time_filter})
{query}"""


KEYED_SILVER = (
    f"SELECT sha256(text) AS doc_key, category, urgency, n_chars FROM ({SILVER_TEXTS})"
)

ON_TIME_PANELS = _exclude_late_rows(WINDOWED_PANELS)

ON_TIME_ALERT_STATES = _exclude_late_rows(REQUEST_ALERT_STATES)

DOWN_ALERT_CHANGES = f"""
WITH states AS ({DOWN_ALERT_STATES})
SELECT instance_name, min(tick) AS tick, alert_state, active_since FROM states GROUP BY ALL
UNION ALL
SELECT instance_name, max(tick) + INTERVAL 15 SECOND, 'inactive', active_since
FROM states GROUP BY instance_name, active_since"""

CLASS_TOTALS = f"""
SELECT predicted, count(*) AS n_predictions, count(*) / sum(count(*)) OVER () AS share
FROM {SUCCESSFUL_PREDICTIONS} GROUP BY 1"""

LATENCY_BUCKETS_BY_INSTANCE = f"""
SELECT instance_name, endpoint, bucket_no, upper_bound,
       count(*) FILTER (upper_bound IS NULL OR duration_s <= upper_bound) AS n_cumulative,
       sum(duration_s) AS value_sum
FROM {ANSWERED_REQUESTS},
     (SELECT unnest(range(15))::INT AS bucket_no, unnest({LATENCY_BUCKET_BOUNDS}) AS upper_bound)
GROUP BY 1, 2, 3, 4"""

UNMATCHED_LOG_ROWS = _exclude_late_rows(
    """
SELECT 'no_prediction' AS gap_kind, request_id, -1 AS pos, ts, instance_name, endpoint
FROM request_log r
WHERE status_code = 200 AND endpoint IN ('/predict', '/predict/batch') AND NOT EXISTS (
    FROM prediction_log p
    WHERE p.request_id = r.request_id AND abs(epoch_us(p.ts) - epoch_us(r.ts)) <= 30000000)
UNION
SELECT 'no_request', request_id, pos, ts, instance_name, endpoint
FROM prediction_log p
WHERE NOT EXISTS (
    FROM request_log r
    WHERE p.request_id = r.request_id AND abs(epoch_us(p.ts) - epoch_us(r.ts)) <= 30000000)"""
)

"""DuckDB reference SQL for the evaluation queries."""

from wardflow.plans.corpus_sql import GOLD_CTES
from wardflow.plans.latency_sql import round_half_even
from wardflow.plans.scoring_sql import build_score_ctes

EVALUATION_CTES = f"""{GOLD_CTES},
{build_score_ctes("SELECT doc_key AS doc, * FROM gold WHERE split <> 'train'")},
answers AS MATERIALIZED (SELECT doc, model_id, backend, split, urgency, predicted FROM scores),
classes AS (
    SELECT model_id, backend, split, class_name,
           count(*) FILTER (urgency = class_name) AS support,
           count(*) FILTER (predicted = class_name) AS picked,
           count(*) FILTER (urgency = class_name AND predicted = class_name) AS hits,
           coalesce(hits / nullif(picked, 0), 0) AS class_precision,
           coalesce(hits / nullif(support, 0), 0) AS class_recall,
           2 * hits / (support + picked) AS f1
    FROM answers, (VALUES ('attention'), ('normal'), ('urgent')) c(class_name)
    GROUP BY 1, 2, 3, 4 HAVING support + picked > 0),
summary AS (
    SELECT model_id, backend, split, sum(support)::BIGINT AS n_texts,
           sum(hits)::BIGINT AS n_correct, avg(f1) AS f1
    FROM classes GROUP BY ALL),
degradation AS (
    SELECT model_id, a.n_texts, a.f1 AS full_f1, b.f1 AS reduced_f1
    FROM summary a JOIN summary b USING (model_id, split)
    WHERE split = 'test' AND a.backend = 'fp64' AND b.backend = 'int8')"""


def _severity_sql(urgency: str) -> str:
    return f"list_position(['normal', 'attention', 'urgent'], {urgency})"


MODEL_SUMMARIES = f"""
WITH {EVALUATION_CTES}
SELECT model_id, split, n_texts, n_correct, {round_half_even("n_correct / n_texts", 4)} AS accuracy,
       {round_half_even("f1", 4)} AS macro_f1
FROM summary WHERE backend = 'fp64'"""

CONFUSION_CELLS = f"""
WITH {EVALUATION_CTES}, labels AS (SELECT DISTINCT model_id, split, urgency FROM answers)
SELECT model_id, split, urgency, predicted, count(doc) AS n_texts
FROM labels JOIN (SELECT model_id, split, urgency AS predicted FROM labels) USING (model_id, split)
LEFT JOIN (SELECT * FROM answers WHERE backend = 'fp64') USING (model_id, split, urgency, predicted)
GROUP BY ALL"""

CLASS_SCORES = f"""
WITH {EVALUATION_CTES}, lines AS (SELECT * FROM classes WHERE backend = 'fp64')
SELECT model_id, split, class_name, class_precision, class_recall, f1, support FROM lines
UNION ALL
SELECT model_id, split, 'macro avg', avg(class_precision), avg(class_recall), avg(f1),
       sum(support)::BIGINT
FROM lines GROUP BY 1, 2
UNION ALL
SELECT model_id, split, 'weighted avg', sum(class_precision * support) / sum(support),
       sum(class_recall * support) / sum(support), sum(f1 * support) / sum(support),
       sum(support)::BIGINT
FROM lines GROUP BY 1, 2"""

ERRORS_BY_CATEGORY = f"""
WITH {EVALUATION_CTES}
SELECT category, urgency, count(*) AS n_texts, count(*) FILTER (predicted = urgency) AS n_correct,
       count(*) FILTER ({_severity_sql("predicted")} < {_severity_sql("urgency")}) AS n_under,
       n_texts - n_correct - n_under AS n_over, n_under / n_texts AS under_rate
FROM served WHERE split = 'test' GROUP BY 1, 2"""

INT8_CLASS_CHANGES = f"""
WITH {EVALUATION_CTES}
SELECT model_id, doc_key, urgency, a.predicted AS predicted_fp64, b.predicted AS predicted_int8,
       a.confidence AS confidence_fp64, b.confidence AS confidence_int8,
       {_severity_sql("b.predicted")} < {_severity_sql("a.predicted")} AS downgraded
FROM scores a JOIN scores b USING (model_id, doc_key, urgency, split)
WHERE split = 'test' AND a.backend = 'fp64' AND b.backend = 'int8' AND a.predicted <> b.predicted"""

QUALITY_VERDICTS = f"""
WITH {EVALUATION_CTES}
SELECT model_id, floor_name, min_macro_f1, {round_half_even("f1", 4)} AS macro_f1_val,
       coalesce(macro_f1_val >= min_macro_f1, false) AS passed
FROM model_store
LEFT JOIN (SELECT * FROM summary WHERE split = 'val' AND backend = 'fp64') USING (model_id),
(VALUES ('default', 0.5::DOUBLE), ('raised', 0.99)) floors(floor_name, min_macro_f1)"""

DEGRADATION_VERDICTS = f"""
WITH {EVALUATION_CTES},
changed AS (
    SELECT model_id AS id FROM answers WHERE split = 'test'
    GROUP BY model_id, doc HAVING count(DISTINCT predicted) > 1)
SELECT model_id, coalesce(n_texts, 0) AS n_texts,
       (SELECT count(*) FROM changed WHERE id = model_id) AS n_changed,
       {round_half_even("full_f1", 4)} AS macro_f1_fp64, {round_half_even("reduced_f1", 4)} AS macro_f1_int8,
       coalesce(full_f1 - reduced_f1 <= 0.02, false) AS passed
FROM model_store LEFT JOIN degradation USING (model_id)"""

ACCURACY_BY_CONFIDENCE = f"""
WITH {EVALUATION_CTES},
placed AS (
    SELECT *, [0.5, 0.6, 0.7, 0.8, 0.9, 0.95, 0.99, 1]::DOUBLE[] AS bounds,
           len(list_filter(bounds, lambda bound: bound < confidence))::INT AS band_no
    FROM scores WHERE slot = 'current' AND backend = 'fp64'),
bands AS (
    SELECT split, band_no, bounds[band_no + 1] AS upper_bound, count(*) AS n_texts,
           count(*) FILTER (predicted = urgency) AS n_correct, n_correct / n_texts AS accuracy,
           avg(confidence) AS mean_confidence
    FROM placed GROUP BY 1, 2, 3)
SELECT *, sum(n_texts * abs(accuracy - mean_confidence)) OVER (PARTITION BY split)
          / sum(n_texts) OVER (PARTITION BY split) AS calibration_error
FROM bands"""

# Isotonic regression via the max-min formula: over the intervals containing a bin, take the
# minimum mean across end points, then the maximum across start points.
CALIBRATED_TEST_SCORES = f"""
WITH {EVALUATION_CTES},
binned AS (
    SELECT doc, split, urgency, confidence, unnest(['attention', 'normal', 'urgent']) AS class_name,
           least(floor(1000 * unnest([p_attention, p_normal, p_urgent])), 999) AS bin
    FROM served),
bins AS (
    SELECT class_name, bin, count(*) AS n, count(*) FILTER (urgency = class_name) AS hits
    FROM binned WHERE split = 'val' GROUP BY ALL),
spans AS (
    SELECT class_name, a.bin AS start, b.bin, sum(b.hits) OVER span / sum(b.n) OVER span AS mean
    FROM bins a JOIN bins b USING (class_name) WHERE a.bin <= b.bin
    WINDOW span AS (PARTITION BY class_name, a.bin ORDER BY b.bin)),
fitted AS (
    SELECT class_name, bin AS knot, max(lowest) AS fit
    FROM (SELECT *, min(mean) OVER (PARTITION BY class_name, start ORDER BY bin DESC) AS lowest
          FROM spans)
    GROUP BY ALL),
around AS (
    SELECT doc, urgency, confidence, class_name, bin,
           max([knot, fit]) FILTER (knot <= bin) AS low,
           min([knot, fit]) FILTER (knot > bin) AS high
    FROM binned JOIN fitted USING (class_name) WHERE split = 'test' GROUP BY ALL),
mapped AS (
    SELECT doc, urgency, confidence AS raw_confidence,
           list(coalesce(low[2] + (high[2] - low[2]) * (bin - low[1]) / (high[1] - low[1]),
                         low[2], high[2]) ORDER BY class_name) AS v
    FROM around GROUP BY ALL)
SELECT doc AS doc_key, urgency, raw_confidence,
       CASE WHEN p[1] >= list_max(p) - 1e-9 THEN 'attention'
            WHEN p[2] >= list_max(p) - 1e-9 THEN 'normal' ELSE 'urgent' END AS predicted,
       list_max(p) AS confidence, p[1] AS p_attention, p[2] AS p_normal, p[3] AS p_urgent
FROM (SELECT *, list_transform(v, lambda x: coalesce(x / nullif(list_sum(v), 0), 1 / 3)) AS p
      FROM mapped)"""

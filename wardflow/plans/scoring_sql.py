"""DuckDB reference SQL for the scoring queries."""

from wardflow.plans.features_sql import CORPUS_ROWS, MODEL_FEATURE_CTE, build_term_ctes


def _format_per_class(template: str, separator: str = ", ") -> str:
    return separator.join(
        template.format(c=name) for name in ("attention", "normal", "urgent")
    )


INT8_WEIGHTS = f"""
SELECT model_id, term, weight_scale,
       {_format_per_class("round_even(w_{c} / weight_scale, 0)::TINYINT AS q_{c}")}
FROM (SELECT *, coalesce(nullif(
          max(greatest({_format_per_class("abs(w_{c})")})) OVER (PARTITION BY model_id), 0) / 127, 1
      ) AS weight_scale FROM model_terms)"""


def build_score_ctes(texts_sql: str) -> str:
    """Build the CTEs that compute ``scores`` for every text and model, in fp64 and int8."""
    return f"""{build_term_ctes(texts_sql)}, {MODEL_FEATURE_CTE},
products AS (
    SELECT doc, model_id, 'fp64' AS backend, count(*) AS n_known,
           {_format_per_class("sum(weight * w_{c}) AS d_{c}")}
    FROM features GROUP BY doc, model_id
    UNION ALL
    SELECT doc, model_id, 'int8', count(*),
           {_format_per_class("sum(round_even(weight / step, 0) * q_{c}) * max(step) * max(weight_scale)")}
    FROM (SELECT *, max(weight) OVER (PARTITION BY doc, model_id) / 255 AS step FROM features)
    JOIN ({INT8_WEIGHTS}) USING (model_id, term) GROUP BY doc, model_id),
scores AS (
    SELECT *, {_format_per_class("b_{c} + coalesce(d_{c}, 0) AS z_{c}")},
           greatest({_format_per_class("z_{c}")}) AS top,
           1 / ({_format_per_class("exp(z_{c} - top)", " + ")}) AS confidence,
           {_format_per_class("exp(z_{c} - top) * confidence AS p_{c}")},
           CASE top {_format_per_class("WHEN z_{c} THEN '{c}'", " ")} END AS predicted
    FROM (SELECT * FROM docs, model_store, (VALUES ('fp64'), ('int8')) b(backend))
    LEFT JOIN products USING (doc, model_id, backend)),
served AS (SELECT * FROM scores WHERE slot = 'current' AND backend = 'fp64')"""


_PREDICTION_COLUMNS = f"predicted, confidence, {_format_per_class('p_{c}')}, backend"
_CORPUS_SCORE_CTES = build_score_ctes(
    f"{CORPUS_ROWS} WHERE medical_abstract IS NOT NULL"
)

CORPUS_PREDICTIONS = f"""
WITH {_CORPUS_SCORE_CTES} SELECT doc AS row_id, {_PREDICTION_COLUMNS}, model_version FROM served"""

INT8_PREDICTIONS = f"""
WITH {_CORPUS_SCORE_CTES}
SELECT doc AS row_id, {_PREDICTION_COLUMNS} FROM scores WHERE slot = 'current' AND backend = 'int8'"""

_CALL_CTES = """
bodies AS (
    SELECT DISTINCT call_id, endpoint = '/predict/batch' AS is_batch, payload,
           CASE WHEN json_valid(payload) THEN payload END AS body
    FROM api_calls),
envelopes AS (
    SELECT *, CASE WHEN coalesce(payload, '') = '' THEN ['body', 'missing']
                   WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN ['body', 'invalid']
                   WHEN NOT is_batch THEN NULL
                   WHEN json_type(body, '$.laudos') IS NULL THEN ['laudos', 'missing']
                   WHEN json_type(body, '$.laudos') <> 'ARRAY' THEN ['laudos', 'invalid']
                   WHEN json_array_length(body, '$.laudos') = 0 THEN ['laudos', 'too_short']
                   WHEN json_array_length(body, '$.laudos') > 100 THEN ['laudos', 'too_long']
              END AS fault,
           CASE WHEN is_batch THEN json_extract(body, '$.laudos[*]') ELSE [body::JSON] END AS parts
    FROM bodies),
elements AS (
    SELECT *, json_extract_string(part, '$.texto') AS text,
           CASE WHEN is_batch THEN 'laudos.' || pos || '.texto' ELSE 'texto' END AS path
    FROM (SELECT call_id, is_batch, unnest(parts) AS part,
                 (generate_subscripts(parts, 1) - 1)::INT AS pos
          FROM envelopes WHERE fault IS NULL)),
faults AS (
    SELECT call_id, pos, fault[1] AS field_path, fault[2] AS reason
    FROM (SELECT call_id, 0 AS pos, fault FROM envelopes
          UNION ALL
          SELECT call_id, pos,
                 CASE WHEN json_type(part) IS DISTINCT FROM 'OBJECT'
                           THEN ['laudos.' || pos, 'invalid']
                      WHEN json_type(part, '$.texto') IS NULL THEN [path, 'missing']
                      WHEN json_type(part, '$.texto') <> 'VARCHAR' THEN [path, 'invalid']
                      WHEN length(text) < 20 THEN [path, 'too_short']
                      WHEN length(text) > 20000 THEN [path, 'too_long'] END
          FROM elements)
    WHERE fault IS NOT NULL),
items AS (
    SELECT call_id, pos, text, length(text)::INT AS n_chars
    FROM elements ANTI JOIN faults USING (call_id))"""

_CALL_SCORE_CTES = (
    f"{_CALL_CTES}, {build_score_ctes('SELECT [call_id, pos] AS doc, * FROM items')}"
)

CALL_VALIDATION_ERRORS = (
    f"WITH {_CALL_CTES} SELECT call_id, field_path, reason FROM faults"
)

REJECTION_MESSAGES = f"""
WITH {_CALL_CTES}
SELECT call_id, count(*)::INT AS n_faults,
       string_agg(printf('''%s'' %s.', field_path, CASE
           WHEN reason = 'missing' THEN 'is required'
           WHEN reason = 'invalid' THEN 'is invalid'
           WHEN field_path = 'laudos' AND reason = 'too_short' THEN 'needs at least 1 item'
           WHEN field_path = 'laudos' THEN 'accepts at most 100 items'
           WHEN reason = 'too_short' THEN 'must have at least 20 characters'
           ELSE 'must have at most 20000 characters' END), ' ' ORDER BY pos) AS message
FROM faults GROUP BY call_id"""

ACCEPTED_TEXTS = f"WITH {_CALL_CTES} SELECT * FROM items"

CALL_PREDICTIONS = f"WITH {_CALL_SCORE_CTES} SELECT call_id, pos, {_PREDICTION_COLUMNS}, model_version FROM served"

CALL_RESPONSES = f"""
WITH {_CALL_SCORE_CTES}
SELECT call_id, 200 AS status_code, count(*)::INT AS n_results,
       list(predicted ORDER BY pos) AS urgencies, list(confidence ORDER BY pos) AS confidences,
       min(model_version) AS model_version, NULL AS detail
FROM served GROUP BY call_id
UNION ALL
SELECT call_id, 422, 0, NULL, NULL, NULL, string_agg(field_path || '=' || reason, ' ' ORDER BY pos)
FROM faults GROUP BY call_id"""

CANDIDATE_DIFFERENCES = f"""
WITH {_CALL_SCORE_CTES}
SELECT staged.model_id, served.predicted AS current_class, staged.predicted AS candidate_class,
       count(*) AS n_texts, avg(staged.confidence - served.confidence) AS mean_confidence_change
FROM served JOIN scores staged USING (doc, backend) WHERE staged.slot = 'staged' GROUP BY ALL"""

COVERAGE_BY_TEXT = f"""
WITH {_CALL_SCORE_CTES}
SELECT call_id, pos, coalesce(n, 0) AS n_terms, coalesce(served.n_known, 0) AS n_known,
       coalesce(served.n_known, 0) / n AS coverage, served.n_known IS NULL AS prior_only
FROM served LEFT JOIN (SELECT doc, count(*) AS n FROM counts GROUP BY doc) USING (doc)"""

_DOCUMENTS = """
SELECT doc_id AS doc, coalesce(lang, '') AS lang, text FROM documents WHERE text IS NOT NULL"""

COVERAGE_BY_LANGUAGE = f"""
WITH {build_score_ctes(_DOCUMENTS)},
known AS (SELECT term FROM model_terms JOIN model_store USING (model_id) WHERE slot = 'current'),
words AS (
    SELECT doc, count(*) AS n, count(*) FILTER (word IN (SELECT term FROM known)) AS n_found
    FROM tokens GROUP BY doc)
SELECT lang, count(*) AS n_docs, coalesce(sum(n), 0)::BIGINT AS n_tokens,
       coalesce(sum(n_found), 0)::BIGINT AS n_known_tokens,
       count(*) FILTER (n_known IS NULL) AS n_prior_only, avg(confidence) AS mean_confidence
FROM served LEFT JOIN words USING (doc) GROUP BY lang"""

TOP_CONTRIBUTING_TERMS = f"""
WITH {_CALL_SCORE_CTES},
decisions AS (
    SELECT doc, model_id, call_id, pos, list_sort([{_format_per_class("(0 - z_{c}, '{c}')")}]) AS ranking,
           ranking[1][2] AS winner, ranking[2][2] AS runner_up,
           ranking[2][1] - ranking[1][1] AS margin
    FROM served),
contributions AS (
    SELECT *, weight * (CASE winner {_format_per_class("WHEN '{c}' THEN w_{c}", " ")} END
                        - CASE runner_up {_format_per_class("WHEN '{c}' THEN w_{c}", " ")} END)
           AS contribution
    FROM decisions JOIN features USING (doc, model_id))
SELECT call_id, pos,
       row_number() OVER (PARTITION BY doc ORDER BY contribution DESC, term)::INT AS term_rank,
       winner AS predicted, runner_up, margin, term, contribution
FROM contributions WHERE contribution > 0 QUALIFY term_rank <= 5"""

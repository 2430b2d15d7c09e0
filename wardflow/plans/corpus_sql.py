"""DuckDB SQL reference implementations of the corpus queries."""


def _build_gold_ctes(prefix: str = "", condition: str = "true") -> str:
    """Build the CTEs that derive ``gold`` from the corpus rows matching ``condition``."""
    return f"""
{prefix}known AS (
    SELECT row_id, origin, medical_abstract AS text, taxonomy.*
    FROM abstracts JOIN taxonomy USING (condition_label)
    WHERE medical_abstract IS NOT NULL AND {condition}),
{prefix}silver AS (
    SELECT text, condition_name AS category, urgency, length(text)::INT AS n_chars
    FROM {prefix}known WHERE length(text) >= 50
    QUALIFY row_number() OVER (PARTITION BY text ORDER BY severity DESC, condition_label) = 1),
{prefix}sizes AS (
    SELECT urgency, count(*) AS c, sum(count(*)) OVER () AS m FROM {prefix}silver GROUP BY 1),
{prefix}train_quota AS (
    SELECT urgency, c, k * c // m + (
        row_number() OVER (ORDER BY k * c % m DESC, urgency) <= k - sum(k * c // m) OVER ()
    )::INT AS n_train, m - k AS rest
    FROM (SELECT *, 7 * m // 10 AS k FROM {prefix}sizes)),
{prefix}quota AS (
    SELECT urgency, n_train, k * c // m + (
        row_number() OVER (ORDER BY k * c % m DESC, urgency) <= k - sum(k * c // m) OVER ()
    )::INT AS n_val
    FROM (SELECT urgency, n_train, c - n_train AS c, rest AS m, rest // 2 AS k
          FROM {prefix}train_quota)),
{prefix}gold AS (
    SELECT sha256(text) AS doc_key, text, category, urgency, n_chars,
           CASE WHEN place <= n_train THEN 'train'
                WHEN place <= n_train + n_val THEN 'val' ELSE 'test' END AS split
    FROM (SELECT *, row_number() OVER (PARTITION BY urgency ORDER BY sha256('42|' || text)) AS place
          FROM {prefix}silver)
    JOIN {prefix}quota USING (urgency))"""


GOLD_CTES = _build_gold_ctes()

SILVER_TEXTS = f"WITH {GOLD_CTES} SELECT * FROM silver"

SPLIT_ASSIGNMENTS = (
    f"WITH {GOLD_CTES} SELECT doc_key, split, category, urgency, n_chars FROM gold"
)

UNKNOWN_LABELS = """
SELECT condition_label, count(*) AS n_rows, count(DISTINCT medical_abstract) AS n_texts,
       min(row_id) AS first_row_id
FROM abstracts ANTI JOIN taxonomy USING (condition_label)
WHERE medical_abstract IS NOT NULL AND condition_label IS NOT NULL
GROUP BY 1"""

CLEANING_COUNTS = f"""
WITH {GOLD_CTES}
SELECT count(*) AS n_input,
       count(*) FILTER (medical_abstract IS NULL OR condition_label IS NULL) AS n_null,
       n_input - n_null - (SELECT count(*) FROM known) AS n_unknown,
       (SELECT count(*) - count(DISTINCT text) FROM known) AS n_collapsed,
       (SELECT count(DISTINCT text) FROM known WHERE length(text) < 50) AS n_short,
       (SELECT count(*) FROM silver) AS n_output
FROM abstracts"""

CONFLICTING_LABELS = f"""
WITH {GOLD_CTES}
SELECT sha256(text) AS doc_key,
       array_to_string(list_sort(list(DISTINCT condition_label)), ',') AS labels,
       count(*) AS n_rows,
       first(condition_label ORDER BY severity DESC, condition_label) AS winning_label,
       first(urgency ORDER BY severity DESC, condition_label) AS urgency
FROM known GROUP BY text HAVING count(DISTINCT condition_label) > 1"""

RANKED_LABEL_SETS = f"""
SELECT labels, count(*) AS n_texts, sum(n_rows)::BIGINT AS n_rows,
       sum(n_rows - 1)::BIGINT AS n_surplus,
       row_number() OVER (ORDER BY count(*) DESC, labels)::INT AS place
FROM ({CONFLICTING_LABELS}) GROUP BY labels"""

_LABEL_POLICY_CTE = """
texts AS (
    SELECT sha256(text) AS doc_key,
           first(row_id ORDER BY origin <> 'train', row_id) AS first_row_id,
           first(urgency ORDER BY origin <> 'train', row_id) AS first_urgency,
           arg_max(urgency, severity) AS resolved_urgency,
           first(severity ORDER BY origin <> 'train', row_id) < max(severity) AS too_mild
    FROM known GROUP BY text)"""

UNDERTRIAGED_TEXTS = f"""
WITH {GOLD_CTES}, {_LABEL_POLICY_CTE} SELECT * EXCLUDE (too_mild) FROM texts WHERE too_mild"""

BALANCE_BY_POLICY = f"""
WITH {GOLD_CTES}, {_LABEL_POLICY_CTE}
SELECT urgency,
       (SELECT count(*) FROM known WHERE known.urgency = u.urgency) AS n_raw,
       (SELECT count(*) FROM texts WHERE first_urgency = urgency) AS n_keep_first,
       (SELECT count(*) FROM texts WHERE resolved_urgency = urgency) AS n_resolved,
       (SELECT count(*) FROM texts WHERE resolved_urgency = urgency AND too_mild) AS n_undertriaged
FROM (SELECT DISTINCT urgency FROM taxonomy) u"""

CLASS_SHARES = f"""
WITH {GOLD_CTES}
SELECT split, urgency, count(*) AS n_texts, count(*) / sum(count(*)) OVER w AS share,
       max(count(*)) OVER w / min(count(*)) OVER w AS imbalance
FROM (SELECT split, urgency FROM gold UNION ALL SELECT 'all', urgency FROM gold)
GROUP BY 1, 2 WINDOW w AS (PARTITION BY split)"""

SPLIT_OVERLAP = f"""
WITH {GOLD_CTES},
members AS (
    SELECT 'source' AS part_of, origin AS side, medical_abstract AS text
    FROM abstracts WHERE medical_abstract IS NOT NULL
    UNION SELECT 'gold', split, text FROM gold)
SELECT layer, side_a, side_b,
       (SELECT count(*) FROM members WHERE part_of = layer AND side = side_a) AS n_a,
       (SELECT count(*) FROM members WHERE part_of = layer AND side = side_b) AS n_b,
       (SELECT count(*) FROM members a JOIN members b USING (part_of, text)
        WHERE part_of = layer AND a.side = side_a AND b.side = side_b) AS n_shared
FROM (VALUES ('source', 'train', 'test'), ('gold', 'train', 'val'), ('gold', 'train', 'test'),
             ('gold', 'val', 'test')) pairs(layer, side_a, side_b)"""

_LINES_CTE = (
    "lines AS (SELECT *, concat_ws('|', split, text, urgency) AS line FROM gold)"
)

GOLD_MANIFEST = f"""
WITH {GOLD_CTES}, {_LINES_CTE}
SELECT (count(DISTINCT urgency) FILTER (split = 'train'))::INT AS n_classes,
       coalesce(string_agg(DISTINCT urgency, ',' ORDER BY urgency) FILTER (split = 'train'), '')
           AS classes,
       count(*) FILTER (split = 'train') AS n_train,
       count(*) FILTER (split = 'val') AS n_val,
       count(*) FILTER (split = 'test') AS n_test,
       sha256(count(*) || '|' || coalesce(sum(('0x' || sha256(line)[:15])::BIGINT), 0))[:16]
           AS split_hash
FROM lines"""

SORTED_LINES_DIGEST = f"""
WITH {GOLD_CTES}, {_LINES_CTE}
SELECT count(*) AS n_lines,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY line), ''))[:16] AS fingerprint
FROM lines"""

CHANGES_BY_LATEST_LOAD = f"""
WITH {GOLD_CTES}, {_build_gold_ctes("old_", "loaded_at < (SELECT max(loaded_at) FROM abstracts)")}
SELECT doc_key, old_gold.split AS old_split, gold.split AS new_split,
       old_gold.urgency AS old_urgency, gold.urgency AS new_urgency
FROM gold LEFT JOIN old_gold USING (doc_key)
WHERE old_gold.split IS DISTINCT FROM gold.split OR old_gold.urgency <> gold.urgency"""

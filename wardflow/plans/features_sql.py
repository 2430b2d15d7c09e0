"""DuckDB reference SQL for the feature queries."""

import unicodedata

from wardflow.plans.corpus_sql import GOLD_CTES


def _build_normalization_table() -> str:
    """Build a per-character normalization lookup CTE, since DuckDB does not support NFKD."""
    pairs = []
    for char in map(chr, range(0x80, 0x20000)):
        decomposed = unicodedata.normalize("NFKD", char.lower())
        normalized = "".join(
            part for part in decomposed if not unicodedata.combining(part)
        )
        if normalized != char:
            pairs.append(char + normalized.replace("'", "''"))
    serialized_pairs = "\t".join(pairs)
    return f"""
folding AS MATERIALIZED (
    SELECT pair[1] AS letter, pair[2:] AS plain
    FROM unnest(string_split('{serialized_pairs}', chr(9))) t(pair))"""


_NORMALIZATION_TABLE = _build_normalization_table()


def build_term_ctes(texts_sql: str) -> str:
    """Build the tokenization CTEs, ending in ``counts``, from a query of ``doc`` and ``text``."""
    return rf"""{_NORMALIZATION_TABLE},
docs AS ({texts_sql}),
folded AS (
    SELECT doc, lower(text) AS text FROM docs WHERE text IS NULL OR strlen(text) = length(text)
    UNION ALL
    SELECT doc, string_agg(coalesce(plain, lower(letter)), '' ORDER BY place)
    FROM (SELECT doc, unnest(letters) AS letter, generate_subscripts(letters, 1) AS place
          FROM (SELECT doc, regexp_extract_all(text, '(?s).') AS letters
                FROM docs WHERE strlen(text) > length(text)))
    LEFT JOIN folding USING (letter) GROUP BY doc),
tokens AS (
    SELECT doc, unnest(words) AS word, unnest(words[2:]) AS next_word
    FROM (SELECT doc, regexp_extract_all(text, '[\p{{L}}\p{{N}}_]{{2,}}') AS words FROM folded)),
counts AS (
    SELECT doc, term, n_words, count(*) AS tf
    FROM (SELECT doc, word AS term, 1 AS n_words FROM tokens
          UNION ALL SELECT doc, word || ' ' || next_word, 2 FROM tokens WHERE next_word IS NOT NULL)
    GROUP BY ALL)"""


CORPUS_ROWS = "SELECT row_id AS doc, medical_abstract AS text FROM abstracts"

MODEL_FEATURE_CTE = """
features AS (
    SELECT *, raw / sqrt(sum(raw * raw) OVER (PARTITION BY doc, model_id)) AS weight
    FROM (SELECT *, (1 + ln(tf)) * idf AS raw FROM counts JOIN model_terms USING (term)))"""

_VOCABULARY_CTES = f"""{GOLD_CTES}, {build_term_ctes("SELECT doc_key AS doc, split, text FROM gold")},
vocabulary AS (
    SELECT term, (row_number() OVER (ORDER BY term) - 1)::INT AS term_id, df, cf,
           ln((1 + (SELECT count(*) FROM docs WHERE split = 'train')) / (1 + df)) + 1 AS idf
    FROM (SELECT term, count(*) AS df, sum(tf)::BIGINT AS cf FROM counts JOIN docs USING (doc)
          WHERE split = 'train' GROUP BY term HAVING df >= 3 ORDER BY cf DESC, term LIMIT 50000))"""

NORMALIZED_TEXTS = f"""
WITH {build_term_ctes(CORPUS_ROWS)} SELECT doc AS row_id, text AS normalized FROM folded"""

TERM_COUNTS = f"WITH {build_term_ctes(CORPUS_ROWS)} SELECT doc AS row_id, term, n_words, tf FROM counts"

FITTED_VOCABULARY = f"WITH {_VOCABULARY_CTES} SELECT * FROM vocabulary"

GOLD_FEATURES = f"""
WITH {_VOCABULARY_CTES}
SELECT doc AS doc_key, term_id, split, raw / sqrt(sum(raw * raw) OVER (PARTITION BY doc)) AS weight
FROM (SELECT doc, term_id, (1 + ln(tf)) * idf AS raw FROM counts JOIN vocabulary USING (term))
JOIN docs USING (doc)"""

SERVED_MODEL_FEATURES = f"""
WITH {build_term_ctes(CORPUS_ROWS)}, {MODEL_FEATURE_CTE}
SELECT doc AS row_id, term, tf, weight
FROM features JOIN model_store USING (model_id) WHERE slot = 'current'"""

"""DuckDB reference SQL for class weights, the only training result expressible in SQL.

Fitted models are tested by checking their properties instead.
"""

from wardflow.plans.corpus_sql import GOLD_CTES

BALANCED_CLASS_WEIGHTS = f"""
WITH {GOLD_CTES}
SELECT urgency, count(*) AS n_texts,
       sum(count(*)) OVER () / (count(*) OVER () * count(*)) AS class_weight
FROM gold WHERE split = 'train' GROUP BY urgency"""

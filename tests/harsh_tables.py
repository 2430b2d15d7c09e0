"""Sample tables with injected edge cases: skewed keys, heavy duplication and extreme values.

All injected values are synthetic and conform to the table schemas.
"""

from __future__ import annotations

import random
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import MIDNIGHT, at
from wardflow.sources.tables import SCHEMAS

_LOG_REPLACEMENTS = {
    "instance_name": ["hot", "hot", ""],
    "endpoint": ["", "/predict|p50", "/predict"],
    "ts": [MIDNIGHT, at(-15), at(400 * 86_400)],
}
REPLACEMENTS = {
    "request_log": {
        **_LOG_REPLACEMENTS,
        "status_code": [None, 0, 399, 499, 500, 599, 600],
        "duration_s": [0.0, 4e-7, 6e-7, 0.1, 1.0, 90_000.0],
    },
    "prediction_log": {
        **_LOG_REPLACEMENTS,
        "predicted": ["", "n/a"],
        "confidence": [None, 0.0, 1.0, 1.5],
        "inference_s": [None, 0.0, 1.0, 7.0],
    },
    "heartbeats": {"is_up": [False], "requests_total": [None, 0, 10**15]},
    "bench_samples": {"latency_ns": [1, 50, 150, 250, 10**11]},
    "load_samples": {"latency_ms": [0.0, 2.0005, 10_000.0], "status_code": [None]},
}


def write_edge_case_tables(source_dir: Path, target_dir: Path) -> None:
    rng = random.Random(3)
    for table_name in SCHEMAS:
        table = pq.read_table(source_dir / f"{table_name}.parquet")
        if table_name in REPLACEMENTS:
            distinct_rows = {repr(row): row for row in table.to_pylist()}.values()
            rows = [
                _inject_edge_cases(row, REPLACEMENTS[table_name], rng)
                for row in distinct_rows
            ]
            if "sample_id" not in table.column_names:
                rows += rng.sample(rows, len(rows) // 10) + [rng.choice(rows)] * (
                    len(rows) // 2
                )
            rng.shuffle(rows)
            table = pa.Table.from_pylist(rows, table.schema)
        pq.write_table(table, target_dir / f"{table_name}.parquet")


def _inject_edge_cases(
    row: dict, replacements: dict[str, list], rng: random.Random
) -> dict:
    updated_row = row | {
        column: rng.choice(values)
        for column, values in replacements.items()
        if rng.random() < 0.3
    }
    if "logged_at" in updated_row:
        delay_s = rng.choice([0, 0, 30, 30.000001, 5000])
        updated_row["logged_at"] = updated_row["ts"] + timedelta(seconds=delay_s)
    return updated_row

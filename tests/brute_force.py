"""Simple, unoptimised single-machine reference implementations of the library's operations."""

from __future__ import annotations

import csv
import hashlib
import io
import math
import re
import unicodedata
from collections import Counter
from fractions import Fraction
from itertools import pairwise

import numpy as np

CLASSES = ("attention", "normal", "urgent")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def normalize(text: str) -> str:
    decomposed = unicodedata.normalize("NFKD", text.lower())
    return "".join(char for char in decomposed if not unicodedata.combining(char))


def count_terms(text: str | None) -> Counter:
    tokens = re.findall(r"\w\w+", normalize(text or ""))
    return Counter(tokens + [" ".join(bigram) for bigram in pairwise(tokens)])


def features(text: str, idf: dict[str, float]) -> dict[str, float]:
    tfidf = {
        t: (1 + math.log(n)) * idf[t] for t, n in count_terms(text).items() if t in idf
    }
    return {term: value / math.hypot(*tfidf.values()) for term, value in tfidf.items()}


def softmax(logits) -> np.ndarray:
    exp_logits = np.exp(logits - np.max(logits, axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def predict_probabilities(
    text, idf, weights, intercepts, backend="fp64"
) -> list[float]:
    vector = features(text, idf)
    x = np.array(list(vector.values()))
    w = np.array([weights[term] for term in vector]).reshape(len(x), len(intercepts))
    b = np.array(intercepts)
    if backend == "fp32":
        x, w, b = (values.astype(np.float32) for values in (x, w, b))
    if backend == "int8" and len(x):
        x_scale = x.max() / 255
        w_scale = np.abs(list(weights.values())).max() / 127 or 1
        x, w = np.rint(x / x_scale) * x_scale, np.rint(w / w_scale) * w_scale
    return softmax((x @ w + b).astype(float)).tolist()


def macro_f1(pairs: list[tuple[str, str]]) -> float:
    def f1(label):
        return (
            2 * pairs.count((label, label)) / sum(pair.count(label) for pair in pairs)
        )

    return float(
        np.mean([f1(label) for label in {label for pair in pairs for label in pair}])
    )


def percentile(values, percent: int):
    return sorted(values)[len(values) * percent // 100]


def split(urgency_by_text: dict[str, str], seed: int = 42) -> dict[str, str]:
    """Assign each text to the train, val or test split, stratified by urgency."""
    unassigned = sorted(urgency_by_text, key=lambda text: sha256(f"{seed}|{text}"))
    split_by_text = {}
    for split_name, fraction in (
        ("train", Fraction(7, 10)),
        ("val", Fraction(1, 2)),
        ("test", 1),
    ):
        split_size, class_counts = int(len(unassigned) * fraction), Counter(
            urgency_by_text[text] for text in unassigned
        )
        quotas = {
            urgency: Fraction(split_size * count, len(unassigned))
            for urgency, count in class_counts.items()
        }
        for _ in range(split_size):
            next_class = min(quotas, key=lambda urgency: (-quotas[urgency], urgency))
            quotas[next_class] -= 1
            text = next(
                text for text in unassigned if urgency_by_text[text] == next_class
            )
            unassigned.remove(text)
            split_by_text[text] = split_name
    return split_by_text


def read_delivery(file: dict) -> tuple[str, list[list[str]] | None]:
    """Parse a delivered CSV and return its validation status and data rows (None if unreadable)."""
    eof_marker = "<end of file>"
    text = (file["csv_text"] or "").removeprefix("\ufeff")
    csv.field_size_limit(1 << 30)
    *rows, last_row = [
        row
        for row in csv.reader(io.StringIO(f"{text}\n{eof_marker}", newline=""))
        if row
    ]
    if (
        last_row != [eof_marker]
        or not rows
        or any(len(row) > len(rows[0]) for row in rows)
    ):
        return "unreadable", None
    second_col = (
        "condition_name" if file["file_kind"] == "labels" else "medical_abstract"
    )
    if rows[0] != ["condition_label", second_col]:
        return "bad_columns", rows[1:]
    return "ok" if len(rows) - 1 == file["expected_rows"] else "bad_count", rows[1:]


def bronze(files: list[dict]) -> list[tuple]:
    records = []
    for file in {file["file_id"]: file for file in files}.values():
        status, rows = read_delivery(file)
        if status == "ok" and file["file_kind"] != "labels":
            for row_number, row in enumerate(rows, 1):
                label = int(row[0]) if re.fullmatch("[0-9]{1,18}", row[0]) else None
                records.append(
                    (
                        file["file_id"],
                        row_number,
                        file["file_kind"],
                        label,
                        "".join(row[1:]) or None,
                    )
                )
    return records

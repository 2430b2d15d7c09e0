"""Monitoring panels computed from the time slots of ``windows``. Empty windows produce no rows."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.functions.clock import DAY_S
from wardflow.functions.histogram import DURATION_BUCKETS
from wardflow.operators.frames import explode_records, union_all
from wardflow.operators.percentiles import REPORTED_PERCENTS
from wardflow.operators.running import running_totals
from wardflow.operators.windows import (
    LONG_WINDOW_S,
    SHORT_WINDOW_S,
    sum_sliding_windows,
)

SERIES_SCHEMA = "panel string, series string, tick timestamp, panel_value double"


def request_rate(request_slots: DataFrame) -> DataFrame:
    windows = sum_sliding_windows(
        request_slots, ["endpoint"], SHORT_WINDOW_S, ["n_requests"]
    )
    return windows.withColumn("per_second", F.col("n_requests") / SHORT_WINDOW_S)


def latency_quantiles(request_slots: DataFrame) -> DataFrame:
    return sum_sliding_windows(
        request_slots, ["endpoint"], SHORT_WINDOW_S, ["latency"], DURATION_BUCKETS
    ).select(
        "endpoint",
        "tick",
        DURATION_BUCKETS.total("latency").alias("n_requests"),
        *(
            DURATION_BUCKETS.quantile("latency", p).alias(f"p{p}_s")
            for p in REPORTED_PERCENTS
        ),
    )


def error_rate(request_slots: DataFrame) -> DataFrame:
    total = F.col("n_requests")
    return sum_sliding_windows(
        request_slots, [], SHORT_WINDOW_S, ["n_requests", "n_4xx", "n_5xx"]
    ).select(
        "tick",
        total,
        *(
            (100 * F.col(f"n_{kind}") / total).alias(f"pct_{kind}")
            for kind in ("4xx", "5xx")
        ),
    )


def inference_p95(prediction_slots: DataFrame) -> DataFrame:
    return (
        sum_sliding_windows(
            prediction_slots,
            ["backend"],
            SHORT_WINDOW_S,
            ["inference"],
            DURATION_BUCKETS,
        )
        .select(
            "backend",
            "tick",
            DURATION_BUCKETS.total("inference").alias("n_predictions"),
            DURATION_BUCKETS.quantile("inference", 95).alias("p95_s"),
        )
        .filter(F.col("n_predictions") > 0)
    )


def confidence_drift(prediction_slots: DataFrame, gather: bool = False) -> DataFrame:
    scored_slots = prediction_slots.filter(F.col("n_rated") > 0)
    value_cols = ["n_rated", "confidence_sum"]
    return sum_sliding_windows(
        scored_slots, ["instance_name"], LONG_WINDOW_S, value_cols, gather=gather
    ).select(
        "instance_name",
        "tick",
        F.col("n_rated").alias("n_predictions"),
        (F.col("confidence_sum") / F.col("n_rated")).alias("mean_confidence"),
    )


def cumulative_class_counts(prediction_slots: DataFrame) -> DataFrame:
    """Return each class's count since the start of the log, at the ticks where it increased."""
    increments = prediction_slots.groupBy(
        "predicted", F.col("slot_end").alias("tick")
    ).agg(F.sum("n_predictions").alias("n_predictions"))
    return running_totals(increments, ["predicted"], "tick", ["n_predictions"], DAY_S)


def request_series(slots: DataFrame) -> DataFrame:
    """Return the request rate, latency and error rate panels as time series."""
    endpoint = F.col("endpoint")
    quantiles = [
        (F.concat(endpoint, F.lit(f"|p{p}")), f"p{p}_s") for p in REPORTED_PERCENTS
    ]
    return union_all(
        [
            _unpivot_series(
                "request_rate", request_rate(slots), [(endpoint, "per_second")]
            ),
            _unpivot_series("latency_quantiles", latency_quantiles(slots), quantiles),
            _unpivot_series(
                "error_rate",
                error_rate(slots),
                [("4xx", "pct_4xx"), ("5xx", "pct_5xx")],
            ),
        ]
    )


def prediction_series(slots: DataFrame, gather: bool = False) -> DataFrame:
    """Return the inference p95 and confidence drift panels as time series.

    Use ``gather`` when each instance has only a few slots per tick; see ``sum_sliding_windows``.
    """
    drift_series = [(F.col("instance_name"), "mean_confidence")]
    inference_series = [(F.col("backend"), "p95_s")]
    return _unpivot_series(
        "inference_p95", inference_p95(slots), inference_series
    ).unionByName(
        _unpivot_series(
            "confidence_drift", confidence_drift(slots, gather), drift_series
        )
    )


def class_mix_series(slots: DataFrame) -> DataFrame:
    return _unpivot_series(
        "predicted_mix",
        cumulative_class_counts(slots),
        [(F.col("predicted"), "n_predictions")],
    )


def _unpivot_series(
    panel: str, df: DataFrame, series: Iterable[tuple[Column | str, str]]
) -> DataFrame:
    """Unpivot a panel to long format. ``series`` holds (series name, value column) pairs."""
    points = (
        dict(
            panel=panel,
            series=name,
            tick=F.col("tick"),
            panel_value=F.col(value_col).cast("double"),
        )
        for name, value_col in series
    )
    return df.select(explode_records(points))

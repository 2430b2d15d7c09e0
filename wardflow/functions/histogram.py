"""Cumulative histograms with fixed bucket bounds.

A histogram is an array with the count of values less than or equal to each bound, followed by
the total count. Histograms are additive, so their state size is independent of traffic volume.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class HistogramBuckets:
    bounds: tuple[float, ...]

    def __len__(self) -> int:
        return len(self.bounds) + 1

    def observe(self, value: str) -> Column:
        """Aggregate a column's non-null values into a histogram."""
        bucket_counts = ", ".join(
            f"count_if({value} <= {bound!r}D)" for bound in self.bounds
        )
        return F.expr(f"array({bucket_counts}, count({value}))")

    def round_up(self, value: str) -> Column:
        """Round each value up to its bucket's upper bound, leaving the histogram unchanged.

        The low-cardinality result compresses far better in a shuffle than the exact values.
        """
        cases = " ".join(
            f"WHEN {value} <= {bound!r}D THEN {bound!r}D" for bound in self.bounds
        )
        return F.expr(f"CASE {cases} WHEN {value} IS NOT NULL THEN double('inf') END")

    def merge(self, histogram: str) -> Column:
        """Aggregate a column of histograms by summing them element-wise."""
        sums = ", ".join(f"sum({histogram}[{index}])" for index in range(len(self)))
        return F.expr(f"array({sums})")

    def total(self, histogram: str) -> Column:
        return F.col(histogram)[len(self.bounds)]

    def quantile(self, histogram: str, percent: int) -> Column:
        """Estimate a percentile by interpolating within its bucket. Null for an empty histogram.

        The first bucket starts at 0, and the unbounded bucket returns the largest bound.
        """
        rank = self.total(histogram) * percent / 100
        index = F.size(F.filter(histogram, lambda count: count < rank))
        n_below = F.coalesce(F.get(histogram, index - 1), F.lit(0))
        lower = F.coalesce(F.get(self._bounds(), index - 1), F.lit(0.0))
        upper = F.coalesce(F.get(self._bounds(), index), lower)
        n_in_bucket = F.get(histogram, index) - n_below
        return lower + F.try_divide((upper - lower) * (rank - n_below), n_in_bucket)

    def entries(self, histogram: Column | str) -> Column:
        """Return an array of ``bucket_no``, ``upper_bound`` (null if unbounded), ``n_cumulative``."""
        return F.transform(
            histogram,
            lambda count, index: F.struct(
                index.alias("bucket_no"),
                F.get(self._bounds(), index).alias("upper_bound"),
                count.alias("n_cumulative"),
            ),
        )

    def _bounds(self) -> Column:
        return F.expr(f"array({', '.join(f'{bound!r}D' for bound in self.bounds)})")


# Bucket upper bounds used by the service, for durations (in seconds) and confidence.
DURATION_BUCKETS = HistogramBuckets(
    (
        0.00005,
        0.0001,
        0.00025,
        0.0005,
        0.001,
        0.0025,
        0.005,
        0.01,
        0.025,
        0.05,
        0.1,
        0.25,
        0.5,
        1.0,
    )
)
CONFIDENCE_BUCKETS = HistogramBuckets((0.5, 0.6, 0.7, 0.8, 0.9, 0.95, 0.99, 1.0))

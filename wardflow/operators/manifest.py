"""Digests for detecting changes to gold texts, labels or split assignments."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.functions.digest import ResumableSha256
from wardflow.operators.split import SPLITS
from wardflow.sources.storage import new_scratch_dir

MANIFEST_SCHEMA = """
    n_classes int, classes string, n_train bigint, n_val bigint, n_test bigint, split_hash string"""
DIGEST_DIGITS = 16


def manifest(gold: DataFrame) -> DataFrame:
    """Return one row with the training classes, the split sizes and ``split_hash``.

    The hash covers the line count and the exact sum of 60 bits of each line's SHA-256. The sum
    is order-independent, so this takes a single scan and does not shuffle the texts.
    """
    line_hash = F.conv(F.substring(F.sha2(_format_line(), 256), 1, 15), 16, 10).cast(
        "decimal(28, 0)"
    )
    subtotals = gold.groupBy("split", "urgency").agg(
        F.count("*").alias("n"), F.sum(line_hash).alias("checksum")
    )

    def sum_or_zero(value: Column) -> Column:
        return F.coalesce(F.sum(value), F.lit(0))

    def when_split(split: str, column: str) -> Column:
        return F.when(F.col("split") == split, F.col(column))

    classes = F.array_sort(F.collect_set(when_split("train", "urgency")))
    signature = F.concat_ws(
        "|", *(sum_or_zero(F.col(name)).cast("string") for name in ("n", "checksum"))
    )
    return subtotals.agg(
        F.size(classes).alias("n_classes"),
        F.array_join(classes, ",").alias("classes"),
        *(sum_or_zero(when_split(split, "n")).alias(f"n_{split}") for split in SPLITS),
        F.substring(F.sha2(signature, 256), 1, DIGEST_DIGITS).alias("split_hash"),
    )


def compute_fingerprint(gold: DataFrame) -> DataFrame:
    """Compute one SHA-256 over all lines in sorted order, matching a single-machine hash.

    The hash is inherently sequential. Lines are range-partitioned and the partitions are hashed
    in order: each task reads one partition and passes only the hash state to the next. Use this
    to compare with an external fingerprint, and ``manifest`` for routine change detection.
    """
    scratch_dir = new_scratch_dir(gold.sparkSession, "sorted-lines")
    lines = gold.select(_format_line().alias("line")).repartitionByRange("line")
    stored = scratch_dir.write(
        lines.withColumn("range", F.spark_partition_id()), partition_by=["range"]
    )
    partition_names = sorted(
        scratch_dir.names("range=*"), key=lambda name: int(name.partition("=")[2])
    )
    *leading_partitions, last_partition = [
        (scratch_dir / name).read(lines.schema) for name in partition_names
    ] or [stored]

    state, n_lines = None, 0
    for partition in leading_partitions:
        (partial_hash,) = _update_hash(partition, state, n_lines).collect()
        state = bytes(partial_hash.state)
        n_lines = partial_hash.n_lines
    empty_digest = F.sha2(F.lit(""), 256)
    return _update_hash(last_partition, state, n_lines).agg(
        F.coalesce(F.max("n_lines"), F.lit(0)).alias("n_lines"),
        F.substring(F.coalesce(F.max("digest"), empty_digest), 1, DIGEST_DIGITS).alias(
            "fingerprint"
        ),
    )


def _format_line() -> Column:
    return F.concat_ws("|", "split", "text", "urgency")


def _update_hash(
    lines: DataFrame, state: bytes | None, n_prior_lines: int
) -> DataFrame:
    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sha = ResumableSha256(state)
        n_lines = n_prior_lines
        for batch in batches:
            separator = "\n" if n_lines else ""
            sha.update((separator + "\n".join(batch["line"].to_pylist())).encode())
            n_lines += batch.num_rows
        result = {"state": sha.state, "n_lines": n_lines, "digest": sha.hexdigest()}
        yield pa.RecordBatch.from_pylist([result])

    sorted_lines = lines.coalesce(1).sortWithinPartitions("line")
    return sorted_lines.mapInArrow(
        hash_batches, "state binary, n_lines bigint, digest string"
    )

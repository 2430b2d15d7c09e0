"""Read a delivery of corpus CSV files from a directory, splitting large files across tasks."""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardflow.functions.csv_text import leaves_quote_open
from wardflow.functions.paths import percent_decode
from wardflow.operators.frames import create_local_df
from wardflow.operators.joins import lookup_join
from wardflow.sources.storage import Location, ScratchSpace, store

DELIVERY_MANIFEST_FILE = "announced.json"
DELIVERY_MANIFEST_SCHEMA = "file_name string, file_kind string, expected_rows bigint"
_SPLIT_KEYS = ["file_name", "split"]
_FILE_NAME_SCHEMA = "file_name string"
# File names that Spark skips because it treats them as markers or incomplete files.
_HIDDEN_FILE_PATTERN = re.compile(r"[_.].*|.*\._COPYING_", re.DOTALL)


def read_delivery(directory: Location, multiline: bool = True) -> DataFrame:
    """Read a delivery in the ``corpus_files`` format, but with one row per ``record_no``.

    The sender lists its files in the ``announced.json`` manifest (JSON Lines). Record 0 is the
    header. Missing or empty files and records with invalid UTF-8 get null text and so fail
    validation. With ``multiline=False``, each line is treated as a record, which saves three
    passes but cannot parse files with line breaks inside quoted fields.

    Only files in the manifest are read. Files that Spark treats as hidden are first copied to a
    temporary name.
    """
    manifest_df = (
        (directory / DELIVERY_MANIFEST_FILE)
        .read(DELIVERY_MANIFEST_SCHEMA, "json")
        .distinct()
    )
    listing_df = create_local_df(
        directory.spark,
        ({"file_name": n} for n in directory.file_names()),
        _FILE_NAME_SCHEMA,
    )
    file_names = [
        name
        for (name,) in listing_df.join(manifest_df, "file_name", "left_semi").collect()
    ]
    hidden_names = set(filter(_HIDDEN_FILE_PATTERN.fullmatch, file_names))
    with ScratchSpace(directory.spark, "delivery") as scratch:
        for name in hidden_names:
            (directory / name).copy_to(scratch / f"({name})")
        hidden_df = _read_lines(
            directory.spark, [scratch / f"({name})" for name in hidden_names]
        )
        hidden_df = hidden_df.withColumn(
            "file_name", F.regexp_extract("file_name", r"(?s)\((.*)\)", 1)
        )
        lines_df = _read_lines(
            directory.spark,
            [directory / name for name in file_names if name not in hidden_names],
        )
        lines_df = scratch.store(lines_df.union(hidden_df), "lines")
        if multiline:
            lines_df = scratch.store(
                _assemble_multiline_records(lines_df, scratch), "lines"
            )
        records_df = _add_running_aggregate(
            lines_df.filter(~F.col("text").isin("", "\r")), F.sum, F.lit(1)
        ).select(
            "file_name",
            (F.col("so_far") - 1).alias("record_no"),
            F.try_validate_utf8("text").alias("csv_text"),
        )
        delivered_df = scratch.store(
            lookup_join(records_df, manifest_df, ["file_name"]), "lines"
        )
        missing_df = manifest_df.join(
            delivered_df.filter("record_no = 0"), "file_name", "left_anti"
        )
        files_df = delivered_df.unionByName(
            missing_df.withColumn("record_no", F.lit(0)), True
        )
        return store(
            files_df.select(F.xxhash64("file_name").alias("file_id"), "*"), "delivery"
        )


def _read_lines(spark: SparkSession, files: list[Location]) -> DataFrame:
    """Read the lines of the given files, escaping glob characters so paths match literally."""
    paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", file.path) for file in files]
    return spark.read.text(paths, lineSep="\n").select(
        percent_decode("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("line"),
        F.col("value").alias("text"),
    )


def _assemble_multiline_records(
    lines_df: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Concatenate lines into CSV records, including records that span input splits.

    A task cannot tell whether its split starts inside a quoted field. However, each line either
    resets the quote state to a known value, preserves it, or toggles it. The state can therefore
    be derived from the last reset and the number of toggles since.
    """
    opens_quote, stays_open = (
        leaves_quote_open(F.col("text"), in_quotes) for in_quotes in (False, True)
    )
    lines_df = lines_df.withColumns({"opens": opens_quote, "stays": stays_open})
    toggle_counts_df = _add_running_aggregate(
        lines_df, F.sum, F.expr("int(opens AND NOT stays)")
    )
    lines_df = scratch.store(
        toggle_counts_df.withColumnRenamed("so_far", "flips"), "lines"
    )

    state_reset = F.expr(
        "if(opens = stays, struct(split, line, flips + int(opens) AS parity), NULL)"
    )
    is_open = F.expr("(flips + nvl(so_far.parity, 0)) % 2 = 1").alias("is_open")
    states_df = _add_running_aggregate(lines_df, F.max, state_reset).select(
        *_SPLIT_KEYS, "line", "text", is_open
    )
    lines_df = scratch.store(states_df, "lines")

    # Key each line by its record's end: the first line at or after it that ends outside quotes.
    record_end = F.when(~F.col("is_open"), F.struct("split", "line"))
    lines_df = _add_running_aggregate(lines_df, F.min, record_end, F.desc)
    sorted_lines = F.sort_array(F.collect_list(F.struct("split", "line", "text")))[
        "text"
    ]
    records_df = (
        lines_df.filter("so_far IS NOT NULL")
        .groupBy("file_name", "so_far")
        .agg(F.array_join(sorted_lines, "\n").alias("text"))
        .select("file_name", "so_far.*", "text")
    )
    # An unclosed quoted field can span most of a file, so emit a lone quote as a placeholder.
    unclosed_df = (
        lines_df.filter("so_far IS NULL")
        .groupBy("file_name")
        .agg(F.max("split"), F.max("line"))
    )
    return records_df.union(unclosed_df.withColumn("text", F.lit('"')))


def _add_running_aggregate(
    lines_df: DataFrame, agg_fn: Callable, value: Column, order_fn: Callable = F.asc
) -> DataFrame:
    """Add the running sum, min or max of ``value`` per file as the ``so_far`` column.

    To avoid sorting a whole file in one partition, each split starts with a seed row holding the
    aggregate of the preceding splits.
    """
    lines_df = lines_df.withColumn("value", value)
    file_window = Window.partitionBy("file_name").orderBy(order_fn("split"))
    prefix_agg = agg_fn(agg_fn("value")).over(
        file_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    seeds_df = lines_df.groupBy(*_SPLIT_KEYS).agg(prefix_agg.alias("value"))
    split_window = Window.partitionBy(*_SPLIT_KEYS).orderBy(
        F.col("line").isNotNull(), order_fn("line")
    )
    return (
        lines_df.unionByName(seeds_df, allowMissingColumns=True)
        .withColumn(
            "so_far",
            agg_fn("value").over(
                split_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .filter("line IS NOT NULL")
        .drop("value")
    )

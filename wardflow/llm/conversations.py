"""Repair the structure of chat conversations at minimum edit cost and record an audit trail.

1. Group turns into segments of bounded size. Most conversations fit in a single segment.
2. Encode each segment as a string with one symbol per turn, representing its role and fault.
3. Compute a transfer matrix for each distinct string using shared grammars (``repair_grammar``).
4. For long conversations, tree-reduce the matrices and backtrack to find the optimal path.
5. Apply each segment's edit script. None of these steps sends turn text to a Python worker.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.llm.batches import text_chunks
from wardflow.llm.corpus import named
from wardflow.llm.repair_grammar import (
    AUDIT_LETTERS,
    END,
    MUST_GO,
    SCRIPT_LETTERS,
    EditCosts,
    TransferMatrix,
    compute_transfer_matrices,
)
from wardflow.operators.frames import with_columns_computed_once
from wardflow.operators.joins import lookup_join
from wardflow.operators.running import running_totals
from wardflow.sources.storage import ScratchSpace, store

FAULTS = ("blank", "duplicate", "truncated", "illegal")
VALID_ROLE_TRANSITIONS = ("su", "ua", "au")
_WHITE_SPACE = " \t\n\x0b\x0c\r"
_SYMBOLS_PER_GRAMMAR = 1 << 16
_MATRIX_TYPE = "array<struct<cost: bigint, rank: int, script: string>>"
_ARROW_MATRIX_TYPE = pa.list_(
    pa.struct({"cost": pa.int64(), "rank": pa.int32(), "script": pa.string()})
)
_SEGMENT_KEYS = ["conv", "segment"]


@dataclass(frozen=True)
class RepairResult:
    """The result of ``repair_conversations``, stored as one row per segment."""

    segments: DataFrame

    def turns(self) -> DataFrame:
        """Return the repaired turns, whose order is given by ``segment`` and ``place``.

        Each row contains ``role``, ``text``, the ``edit`` that produced it (``K``, ``R`` or ``I``)
        and its original ``turn`` number, which is null for inserted turns.
        """
        exploded_df = self.segments.select(
            *_SEGMENT_KEYS, F.posexplode("turns").alias("place", "repaired")
        )
        return exploded_df.select("conv.conv_id", "segment", "place", "repaired.*")

    def report(self, expected: DataFrame | None = None) -> DataFrame:
        """Return one row per ``conv_id`` with its fault counts, repair cost and audit trail.

        ``gaps`` counts missing turn numbers between the first and last turn (null on overflow).
        ``illegal`` counts invalid role transitions between adjacent turns. ``audit`` contains one
        letter per edit. ``repaired_sha256`` is the hash of the repaired ``role:text`` lines.
        IDs in the single-column DataFrame ``expected`` that have no turns are reported as empty
        conversations.
        """
        turn_span = F.max("last_turn").cast("decimal(20, 0)") - F.min("first_turn") + 1
        audits = F.sort_array(F.collect_list(F.struct("segment", "audit")))["audit"]
        report_df = self.segments.groupBy("conv").agg(
            F.zeroifnull(turn_span - F.sum("n_numbers")).try_cast("long").alias("gaps"),
            *(F.sum(name).alias(name) for name in (*FAULTS, "cost")),
            F.array_join(audits, "").alias("audit"),
        )
        report_df = report_df.join(self._digests(), "conv")
        if expected is not None:
            expected_ids_df = (
                expected.toDF("conv_id")
                .select(F.struct("conv_id").alias("conv"))
                .distinct()
            )
            missing_df = expected_ids_df.join(
                self.segments.filter("segment = 0"), "conv", "left_anti"
            )
            defaults = [0] * (len(FAULTS) + 2) + ["", hashlib.sha256().hexdigest()]
            report_df = report_df.union(
                missing_df.select("conv", *map(F.lit, defaults))
            )
        return report_df.select("conv.conv_id", *report_df.drop("conv").columns)

    def _digests(self) -> DataFrame:
        """Hash each conversation. Long ones are streamed, as SHA-256 digests cannot be merged."""
        lines = F.transform(
            "turns", lambda turn: F.concat_ws(":", turn["role"], turn["text"])
        )
        lines_df = self.segments.withColumn("lines", F.array_join(lines, "\n"))
        short_df = lines_df.filter("n_segments = 1").select(
            "conv", F.sha2("lines", 256)
        )
        short_df = short_df.toDF("conv", "repaired_sha256")
        long_df = lines_df.filter("n_segments > 1").select(*_SEGMENT_KEYS, "lines")
        if long_df.isEmpty():
            return short_df
        sorted_df = long_df.repartition("conv").sortWithinPartitions(*_SEGMENT_KEYS)
        return short_df.union(sorted_df.mapInArrow(_hash_lines, short_df.schema))


def repair_conversations(
    turns: DataFrame,
    costs: EditCosts = EditCosts(),
    segment_turns: int = 256,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> RepairResult:
    """Repair each conversation so that it is either empty or an optional system turn followed by
    user/assistant pairs. Roles are identified by their first letter.

    Each turn is assigned the first matching fault: ``blank``, ``duplicate`` (same role and text as
    an earlier turn) or ``truncated`` (does not end in ``.``, ``!`` or ``?``). Blank and duplicate
    turns are always deleted. Other turns are kept, deleted or reassigned to the user or assistant
    role, and empty turns may be inserted. Cost ties are broken by choosing the audit string that
    sorts first in ASCII order.

    Turns are ordered by number (nulls first), then by role and text. Null roles and texts are
    treated as empty strings, texts are used in full, and repeated rows count as duplicates. Rows
    with a null ID form a single conversation. Other columns are ignored regardless of their names,
    and empty input produces empty output.

    ``segment_turns`` limits the number of turns per group, regardless of conversation length. It
    does not affect the result.
    """
    if segment_turns < 2 or min(costs.rerole, costs.delete, costs.insert) < 1:
        raise ValueError(
            "a segment needs room for two turns, and every edit a positive cost"
        )
    turns_df = turns.select(
        # Wrap the ID in a struct to make joins null-safe.
        F.struct(named(id_col).alias("conv_id")).alias("conv"),
        named(turn_col).cast("long").alias("turn"),
        F.coalesce(named(role_col).cast("string"), F.lit("")).alias("role"),
        F.coalesce(named(text_col).cast("string"), F.lit("")).alias("text"),
    )
    with ScratchSpace(turns.sparkSession, "conversation-repair") as scratch:
        turn_counts_df = turns_df.groupBy("conv").count()
        long_ids_df = scratch.store(
            turn_counts_df.filter(F.col("count") > segment_turns).select("conv"), "long"
        )
        short_df = _as_one_segment(
            lookup_join(turns_df, long_ids_df, ["conv"], "left_anti")
        )
        short_df = _with_matrices(
            _aggregate_segments(short_df), costs, scratch, "short"
        )
        solved_df = short_df.withColumn("cell", F.lit(0))
        if not long_ids_df.isEmpty():
            long_df = _split_into_segments(
                lookup_join(turns_df, long_ids_df, ["conv"], "left_semi"),
                segment_turns,
                scratch,
            )
            long_df = _with_matrices(
                _aggregate_segments(long_df), costs, scratch, "long"
            )
            nodes_df = scratch.store(
                long_df.select(*_SEGMENT_KEYS, "n_segments", "matrix"), "nodes"
            )
            solved_df = solved_df.unionByName(
                long_df.join(
                    _select_optimal_cells(nodes_df, segment_turns, scratch),
                    _SEGMENT_KEYS,
                )
            )
        return RepairResult(
            store(_apply_edit_scripts(solved_df, costs), "repaired-conversations")
        )


def _as_one_segment(turns_df: DataFrame) -> DataFrame:
    constants = {"segment": 0, "n_segments": 1, "copies": 1}
    return turns_df.select(
        "*",
        *(F.lit(value).cast("long").alias(name) for name, value in constants.items()),
        *(F.lit(False).alias(name) for name in ("seen", "is_context")),
    )


def _split_into_segments(
    turns_df: DataFrame, segment_size: int, scratch: ScratchSpace
) -> DataFrame:
    """Split long conversations into segments without sorting a whole conversation in one task.

    Identical rows are deduplicated and counted in ``copies``. ``seen`` flags a role and text that
    occurred earlier. Each segment also includes the previous segment's last turn as context.
    """
    distinct_df = turns_df.groupBy(
        "conv", F.struct("turn", "role", "text").alias("row")
    )
    distinct_df = distinct_df.agg(
        F.count("*").alias("copies"), F.lit(1).alias("number")
    )
    numbered_df = running_totals(distinct_df, ["conv"], "row", ["number"])
    numbered_df = numbered_df.select("conv", "number", "copies", "row.*")
    numbered_df = numbered_df.withColumn("digest", F.unhex(F.sha2("text", 256)))
    numbered_df = scratch.store(numbered_df, "numbered")

    content_keys = ["conv", "role", "digest"]
    first_seen_df = numbered_df.groupBy(*content_keys).agg(
        F.min("number").alias("first"), F.count("*").alias("n")
    )
    first_seen_df = scratch.store(first_seen_df.filter("n > 1").drop("n"), "firsts")
    counts_df = numbered_df.groupBy("conv").agg(
        _count_groups(segment_size, "max(number)").alias("n_segments")
    )
    counts_df = scratch.store(counts_df, "counts")
    primary_segment = _count_groups(segment_size, "number") - 1
    return (
        lookup_join(
            lookup_join(numbered_df, first_seen_df, content_keys, "left"),
            counts_df,
            ["conv"],
        )
        .withColumn("seen", F.coalesce(F.col("first") < F.col("number"), F.lit(False)))
        .withColumn(
            "segment",
            F.explode(
                F.sequence(primary_segment, F.expr(f"number DIV {segment_size}"))
            ),
        )
        .filter("segment < n_segments")
        .withColumn("is_context", F.col("segment") > primary_segment)
    )


def _count_groups(group_size: int, count_expr: str) -> Column:
    return F.expr(f"({count_expr} + {group_size - 1}) DIV {group_size}")


def _aggregate_segments(turns_df: DataFrame) -> DataFrame:
    """Aggregate each segment into sorted ``rows``, encoded ``symbols`` and partial report counts."""
    last_char = F.right(F.rtrim("text", F.lit(_WHITE_SPACE)), F.lit(1)).alias("ending")
    role_initial = F.left("role", F.lit(1)).alias("initial")
    row_struct = F.struct(
        "turn", "role", "text", "copies", "seen", role_initial, last_char
    )
    segments_df = turns_df.groupBy(*_SEGMENT_KEYS, "n_segments").agg(
        F.sort_array(F.collect_list(F.when(~F.col("is_context"), row_struct))).alias(
            "rows"
        ),
        F.get(F.collect_list(F.when(F.col("is_context"), row_struct)), 0).alias(
            "context"
        ),
    )
    contents = F.transform("rows", lambda row: F.struct(row["role"], row["text"]))

    def classify_fault(row: Column, i: Column) -> Column:
        is_duplicate = row["seen"] | (
            F.array_position("contents", F.col("contents")[i]) <= i
        )
        return (
            F.when(row["ending"] == "", "blank")
            .when(is_duplicate, "duplicate")
            .when(~row["ending"].isin(*".!?"), "truncated")
            .otherwise("none")
        )

    def validate_turn(row: Column, i: Column) -> Column:
        previous = F.coalesce(F.get("rows", i - 1), F.col("context"))
        is_valid_transition = F.concat(previous["initial"], row["initial"]).isin(
            *VALID_ROLE_TRANSITIONS
        )
        return F.struct(
            row["initial"].alias("initial"),
            (row["copies"] - 1).alias("spare"),
            classify_fault(row, i).alias("fault"),
            is_valid_transition.eqNullSafe(False).alias("is_illegal"),
            (row["turn"].isNotNull() & ~row["turn"].eqNullSafe(previous["turn"])).alias(
                "is_new_number"
            ),
        )

    def encode_turn(turn: Column) -> Column:
        role_code = F.when(turn["initial"].isin(*"sua"), turn["initial"]).otherwise("x")
        forced_delete = F.when(turn["fault"].isin("blank", "duplicate"), MUST_GO)
        return forced_delete.when(
            turn["fault"] == "truncated", F.upper(role_code)
        ).otherwise(role_code)

    def sum_over_turns(metric: Callable[[Column], Column]) -> Column:
        return F.aggregate(
            "judged",
            F.lit(0).cast("long"),
            lambda acc, turn: acc + metric(turn).cast("long"),
        )

    def has_fault(turn: Column, fault: str) -> Column:
        return (turn["fault"] == fault).cast("long")

    segments_df = with_columns_computed_once(segments_df, contents=contents)
    end_marker = F.when(F.col("segment") == F.col("n_segments") - 1, END)
    return with_columns_computed_once(
        segments_df, judged=F.transform("rows", validate_turn)
    ).select(
        *_SEGMENT_KEYS,
        "n_segments",
        "rows",
        F.concat_ws("", F.transform("judged", encode_turn), end_marker).alias(
            "symbols"
        ),
        sum_over_turns(
            lambda turn: has_fault(turn, "blank") * (1 + turn["spare"])
        ).alias("blank"),
        sum_over_turns(
            lambda turn: has_fault(turn, "duplicate")
            + (1 - has_fault(turn, "blank")) * turn["spare"]
        ).alias("duplicate"),
        sum_over_turns(lambda turn: has_fault(turn, "truncated")).alias("truncated"),
        sum_over_turns(
            lambda turn: turn["is_illegal"].cast("long") + turn["spare"]
        ).alias("illegal"),
        sum_over_turns(lambda turn: turn["is_new_number"]).alias("n_numbers"),
        sum_over_turns(lambda turn: turn["spare"]).alias("n_spare"),
    )


def _with_matrices(
    segments_df: DataFrame, costs: EditCosts, scratch: ScratchSpace, name: str
) -> DataFrame:
    segments_df = scratch.store(segments_df, f"{name} segments")
    symbols_df = segments_df.select("symbols").distinct()
    matrices_df = symbols_df.mapInArrow(
        partial(_compute_transfer_matrices, costs),
        f"symbols string, matrix {_MATRIX_TYPE}",
    )
    return lookup_join(
        segments_df, scratch.store(matrices_df, f"{name} matrices"), ["symbols"]
    )


def _compute_transfer_matrices(
    costs: EditCosts, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in text_chunks(batch["symbols"], _SYMBOLS_PER_GRAMMAR):
            matrices = compute_transfer_matrices(
                batch["symbols"][chunk].to_pylist(), costs
            )
            matrix_array = pa.array(
                map(TransferMatrix.spelled_out, matrices), _ARROW_MATRIX_TYPE
            )
            yield batch[chunk].append_column("matrix", matrix_array)


def _select_optimal_cells(
    nodes_df: DataFrame, fan_in: int, scratch: ScratchSpace, level: int = 0
) -> DataFrame:
    """Select the ``cell`` of each node's ``matrix`` on the conversation's optimal repair path."""

    @F.arrow_udf(_MATRIX_TYPE)
    def multiply_children(children: pa.Array) -> pa.Array:
        return pa.array(
            (_multiply_matrices(matrices.as_py()) for matrices in children),
            _ARROW_MATRIX_TYPE,
        )

    roots_df = nodes_df.filter("n_segments = 1").select(
        *_SEGMENT_KEYS, F.lit(0).alias("cell")
    )
    if (non_roots_df := nodes_df.filter("n_segments > 1")).isEmpty():
        return roots_df
    cost_matrix = F.transform("matrix", lambda cell: cell.dropFields("script")).alias(
        "matrix"
    )
    parents_df = (
        non_roots_df.withColumn("child", F.struct("segment", cost_matrix))
        .withColumn("segment", F.expr(f"segment DIV {fan_in}"))
        .groupBy(
            *_SEGMENT_KEYS, _count_groups(fan_in, "n_segments").alias("n_segments")
        )
        .agg(F.sort_array(F.collect_list("child"))["matrix"].alias("matrix"))
    )
    parents_df = scratch.store(
        parents_df.withColumn("matrix", multiply_children("matrix")), f"level {level}"
    )
    path = F.regexp_extract_all(F.col("matrix")[F.col("cell")]["script"], F.lit("."), 0)
    children_df = (
        parents_df.join(
            _select_optimal_cells(parents_df, fan_in, scratch, level + 1), _SEGMENT_KEYS
        )
        .select(*_SEGMENT_KEYS, F.posexplode(path).alias("nth", "digit"))
        .selectExpr("conv", f"segment * {fan_in} + nth", "int(conv(digit, 16, 10))")
    )
    return roots_df.union(children_df)


def _multiply_matrices(matrices: list[list[dict | None]]) -> list:
    """Multiply transfer matrices. Result scripts encode each factor's cell as one hex digit."""
    factors = (
        TransferMatrix(
            {
                i: (cell["cost"], cell["rank"], f"{i:x}")
                for i, cell in enumerate(matrix)
                if cell
            }
        )
        for matrix in matrices
    )
    return reduce(TransferMatrix.then, factors).spelled_out()


def _apply_edit_scripts(segments_df: DataFrame, costs: EditCosts) -> DataFrame:
    """Apply the selected edit scripts. Each step is one row's edit plus any preceding inserts."""

    def apply_edit(row: Column, edit_code: Column) -> Column:
        is_existing_turn = edit_code.isin(*"KUA")
        role = F.when(edit_code == "K", row["role"]).when(edit_code.isin(*"Uu"), "user")
        return F.struct(
            F.when(is_existing_turn, row["turn"]).alias("turn"),
            role.otherwise("assistant").alias("role"),
            F.when(is_existing_turn, row["text"]).otherwise("").alias("text"),
            F.translate(edit_code, SCRIPT_LETTERS, AUDIT_LETTERS).alias("edit"),
        )

    def apply_step(row: Column, step: Column) -> Column:
        edit_codes = F.regexp_extract_all(step, F.lit("[^D]"), 0)
        return F.transform(edit_codes, lambda edit_code: apply_edit(row, edit_code))

    def append_duplicate_deletes(row: Column, step: Column) -> Column:
        return F.concat_ws(
            "", step, F.repeat(F.lit("D"), (row["copies"] - 1).cast("int"))
        )

    best_cell = F.col("matrix")[F.col("cell")]
    steps = F.regexp_extract_all(best_cell["script"], F.lit("[ua]*[KDUA]|[ua]+"), 0)
    script = F.array_join(F.zip_with("rows", steps, append_duplicate_deletes), "")
    return segments_df.select(
        *_SEGMENT_KEYS,
        "n_segments",
        *FAULTS,
        "n_numbers",
        F.array_min("rows.turn").alias("first_turn"),
        F.array_max("rows.turn").alias("last_turn"),
        (best_cell["cost"] + costs.delete * F.col("n_spare")).alias("cost"),
        F.translate(script, SCRIPT_LETTERS, AUDIT_LETTERS).alias("audit"),
        F.flatten(F.zip_with("rows", steps, apply_step)).alias("turns"),
    )


def _hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    segments = (row for batch in batches for row in zip(batch["conv"], batch["lines"]))
    for conv, rows in groupby(segments, lambda row: row[0]):
        digest, separator = hashlib.sha256(), b""
        for _, lines in rows:
            if data := lines.as_py().encode():
                digest.update(separator + data)
                separator = b"\n"
        yield pa.record_batch(
            {"conv": pa.repeat(conv, 1), "repaired_sha256": [digest.hexdigest()]}
        )

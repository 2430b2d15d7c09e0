"""Reference conversation repair using exhaustive search, without grammars, matrices or automata."""

from __future__ import annotations

import heapq
import re
from itertools import pairwise

from tests.brute_force import sha256

WELL_FORMED = re.compile("(s?(ua)+)?")
VALID_PREFIX = re.compile("s?(ua)*u?")


def detect_faults(rows: list[tuple]) -> list[str | None]:
    seen, faults = set(), []
    for _, role, text in rows:
        last_char = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
        fault_flags = {
            "blank": not last_char,
            "duplicate": (role, text) in seen,
            "truncated": last_char not in ".!?",
        }
        faults.append(
            next((fault for fault in fault_flags if fault_flags[fault]), None)
        )
        seen.add((role, text))
    return faults


def find_min_cost_repair(rows: list[tuple]) -> tuple[int, str, tuple]:
    """Return (cost, audit, repaired turns) for the cheapest edit script, breaking ties by audit."""
    faults = detect_faults(rows)
    heap = [(0, "", 0, "", ())]
    visited = set()
    while True:
        cost, audit, pos, role_codes, turns = heapq.heappop(heap)
        if not VALID_PREFIX.fullmatch(role_codes) or (pos, role_codes[-1:]) in visited:
            continue
        visited.add((pos, role_codes[-1:]))
        if pos == len(rows) and WELL_FORMED.fullmatch(role_codes):
            return cost, audit, turns
        edits = [(3, "I", [(role, "")]) for role in ("user", "assistant")]
        if pos < len(rows):
            (_, original_role, text), penalty = rows[pos], 3 * (
                faults[pos] == "truncated"
            )
            edits.append((4, "D", []))
            if faults[pos] not in ("blank", "duplicate"):
                edits += [
                    (3 + penalty, "R", [(role, text)]) for role in ("user", "assistant")
                ]
                edits.append((penalty, "K", [(original_role, text)]))
        for edit_cost, op, new_turns in edits:
            next_state = role_codes + "".join(
                role[:1] or "?" for role, _ in new_turns
            ), (*turns, *new_turns)
            heapq.heappush(
                heap, (cost + edit_cost, audit + op, pos + (op != "I"), *next_state)
            )


def sort_by_turn(rows: list[tuple]) -> list[tuple]:
    filled_rows = [(turn, role or "", text or "") for turn, role, text in rows]
    return sorted(
        filled_rows, key=lambda row: (row[0] is not None, row[0] or 0, *row[1:])
    )


def build_report_row(rows: list[tuple]) -> tuple:
    """Build the expected report row from a conversation's (turn, role, text) tuples."""
    rows = sort_by_turn(rows)
    turn_numbers = {turn for turn, _, _ in rows} - {None}
    faults = detect_faults(rows)
    cost, audit, turns = find_min_cost_repair(rows)
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *(faults.count(fault) for fault in ("blank", "duplicate", "truncated")),
        sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairwise(rows)),
        cost,
        audit,
        sha256("\n".join(f"{role}:{text}" for role, text in turns)),
    )

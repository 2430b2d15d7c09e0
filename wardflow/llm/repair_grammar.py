"""Minimum-cost edits of role sequences, computed with min-plus matrices over a Re-Pair grammar.

A four-state automaton accepts the valid role sequences, ``(s?(ua)+)?``. Each sequence of turns has
a matrix of state-to-state edit costs, and concatenating two sequences corresponds to the min-plus
product of their matrices. Re-Pair (Larsson and Moffat 2000) creates a rule for each symbol pair
that repeats within or across sequences, so each such product is computed only once.

A turn is encoded as its role's initial, or ``x``, in upper case if the turn is truncated. An edit
script has one letter per operation: ``K`` keeps a turn, ``D`` deletes it, ``U`` and ``A`` change
its role to user or assistant, and ``u`` and ``a`` insert a user or assistant turn.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from heapq import heappop, heappush

MUST_GO, END = "-", "$"
SYMBOLS = "suaxSUAX" + MUST_GO + END
# Edit script letters that appear as I (insert) and R (rerole) in the audit string.
SCRIPT_LETTERS, AUDIT_LETTERS = "uaUA", "IIRR"

START, PROMPTED, ASKED, ANSWERED = STATES = range(4)
_TRANSITIONS = {
    (START, "s"): PROMPTED,
    (START, "u"): ASKED,
    (PROMPTED, "u"): ASKED,
    (ASKED, "a"): ANSWERED,
    (ANSWERED, "u"): ASKED,
}
_EXPECTED_ROLE = {START: "u", PROMPTED: "u", ASKED: "a", ANSWERED: "u"}
_CLOSING_TURNS = {START: "", PROMPTED: "ua", ASKED: "a", ANSWERED: ""}
_SCRIPT_TO_AUDIT = str.maketrans(SCRIPT_LETTERS, AUDIT_LETTERS)
_SEQUENCE_SEPARATOR = -1

Rope = str | tuple


@dataclass(frozen=True)
class EditCosts:
    """Cost per edit. Keeping a turn is free; ``truncated`` is added per retained truncated turn."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3


@dataclass(frozen=True)
class TransferMatrix:
    """The cost, rank and edit script of each reachable cell ``4 * entry state + exit state``.

    Ranks order the audit strings that share an entry state. None is a prefix of another, so ranks
    alone break ties between concatenated audits, and ropes are only flattened at the end.
    """

    cells: dict[int, tuple[int, int, Rope]]

    @classmethod
    def cheapest(
        cls, candidates: Iterator[tuple[int, int, object, Rope]]
    ) -> TransferMatrix:
        """Build a matrix from the lowest-cost ``(cell, cost, audit sort key, script)`` per cell."""
        best: dict[int, tuple] = {}
        for cell, cost, key, rope in candidates:
            if cell not in best or (cost, key) < best[cell][:2]:
                best[cell] = cost, key, rope
        ranked = enumerate(sorted(best, key=lambda cell: best[cell][1]))
        return cls(
            {cell: (best[cell][0], rank, best[cell][2]) for rank, cell in ranked}
        )

    def then(self, other: TransferMatrix) -> TransferMatrix:
        return TransferMatrix.cheapest(
            (
                cell - cell % 4 + exit_state,
                cost + right[0],
                (rank, right[1]),
                (rope, right[2]),
            )
            for cell, (cost, rank, rope) in self.cells.items()
            for exit_state in STATES
            if (right := other.cells.get(cell % 4 * 4 + exit_state))
        )

    def spelled_out(self) -> list[tuple[int, int, str] | None]:
        cells = map(self.cells.get, range(16))
        return [cell and (cell[0], cell[1], _flatten_rope(cell[2])) for cell in cells]


def compute_transfer_matrices(
    sequences: Sequence[str], costs: EditCosts
) -> list[TransferMatrix]:
    """Compute the transfer matrix of each symbol sequence using one shared grammar.

    For a sequence terminated by ``END``, the repair is in cell 0 (``START`` to ``START``).
    """
    rules, compressed = re_pair(
        [list(map(SYMBOLS.index, s)) for s in sequences], len(SYMBOLS)
    )
    matrices = [
        TransferMatrix.cheapest(_candidate_edits(symbol, costs)) for symbol in SYMBOLS
    ]
    for left, right in rules:
        matrices.append(matrices[left].then(matrices[right]))
    return [
        reduce(TransferMatrix.then, (matrices[symbol] for symbol in s))
        for s in compressed
    ]


def re_pair(
    sequences: list[list[int]], n_terminals: int
) -> tuple[list[tuple], list[list[int]]]:
    """Replace the most frequent adjacent pair with a new symbol until no pair occurs twice.

    Returns the rules (the pair each new symbol expands to) and the compressed sequences.
    """
    symbols = [
        symbol for sequence in sequences for symbol in (_SEQUENCE_SEPARATOR, *sequence)
    ] + [_SEQUENCE_SEPARATOR]
    prev_pos = list(range(-1, len(symbols)))
    next_pos = list(range(1, len(symbols) + 1))
    occurrences = defaultdict(set)
    heap = []
    rules = []

    def pair_at(pos: int) -> tuple[int, int]:
        return symbols[pos], symbols[next_pos[pos]]

    def enqueue(pairs) -> None:
        for pair in pairs:
            if len(occurrences[pair]) > 1 and _SEQUENCE_SEPARATOR not in pair:
                heappush(heap, (-len(occurrences[pair]), pair))

    for pos in range(len(symbols) - 1):
        occurrences[pair_at(pos)].add(pos)
    enqueue(occurrences)
    while heap:
        neg_count, pair = heappop(heap)
        if len(occurrences[pair]) != -neg_count:
            enqueue([pair])
            continue
        new_pairs = set()
        for pos in sorted(occurrences[pair]):
            if pos in occurrences[pair]:
                for old_pos in (prev_pos[pos], pos, next_pos[pos]):
                    occurrences[pair_at(old_pos)].discard(old_pos)
                symbols[pos], symbols[next_pos[pos]] = n_terminals + len(rules), None
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                for new_pos in (prev_pos[pos], pos):
                    occurrences[pair_at(new_pos)].add(new_pos)
                    new_pairs.add(pair_at(new_pos))
        rules.append(pair)
        enqueue(new_pairs)

    compressed: list[list[int]] = []
    for symbol in symbols[:-1]:
        if symbol == _SEQUENCE_SEPARATOR:
            compressed.append([])
        elif symbol is not None:
            compressed[-1].append(symbol)
    return rules, compressed


def _candidate_edits(
    symbol: str, costs: EditCosts
) -> Iterator[tuple[int, int, str, str]]:
    """Yield the edits that consume a symbol, with up to two inserts (a third revisits a state)."""
    role = symbol.lower()
    penalty = costs.truncated * symbol.isupper()
    for entry_state in STATES:
        if symbol == END:
            script = _CLOSING_TURNS[entry_state]
            yield 4 * entry_state + START, costs.insert * len(script), "I" * len(
                script
            ), script
            continue
        state, inserts = entry_state, ""
        for _ in range(3):
            expected = _EXPECTED_ROLE[state]
            edits = [("D", costs.delete, state)]
            if symbol != MUST_GO:
                edits.append(
                    (
                        expected.upper(),
                        costs.rerole + penalty,
                        _TRANSITIONS[state, expected],
                    )
                )
            if (state, role) in _TRANSITIONS:
                edits.append(("K", penalty, _TRANSITIONS[state, role]))
            for op, cost, exit_state in edits:
                script = inserts + op
                cost = cost + costs.insert * len(inserts)
                yield 4 * entry_state + exit_state, cost, script.translate(
                    _SCRIPT_TO_AUDIT
                ), script
            state = _TRANSITIONS[state, expected]
            inserts = inserts + expected


def _flatten_rope(rope: Rope) -> str:
    parts, stack = [], [rope]
    while stack:
        if isinstance(node := stack.pop(), str):
            parts.append(node)
        else:
            stack += reversed(node)
    return "".join(parts)

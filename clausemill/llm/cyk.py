"""Weighted CYK parsing of a sequence of turns under a repair grammar in Chomsky normal form.

A well-formed conversation's role initials match ``(s?(ua)+)?`` between the boundary markers ``^`` and ``$``. The
nonterminal ``pq`` derives the spans that can be edited to follow ``p`` and leave ``q`` as the last role:

    pq -> pr rq      for any r
    pq -> turn       by Keep or Rerole, if q may follow p
    pp -> turn       by Delete

Each turn's cell is closed under prepending an Insert. A cell holds the minimum ``(cost, edits)`` per nonterminal,
where ``edits`` is an edit script with one initial per edit. Two scripts for the same span cover the same turns and end
at the last turn, so neither is a prefix of the other. The lexicographically smallest script for a span is therefore
the concatenation of the smallest scripts for its halves.

Each turn is encoded as one letter: its role's initial or ``o`` for any other role, in upper case if the text is
truncated, or ``x`` if the turn must be deleted.
"""

from collections.abc import Iterable, Sequence
from dataclasses import astuple, dataclass
from itertools import batched, product

BEGIN = "^"
END = "$"
OTHER_ROLE = "o"
DOOMED = "x"
START_SYMBOL = BEGIN + END
ROLE_INITIALS = "sua"
# Valid pairs of adjacent roles, without and with the boundary markers.
ROLE_PAIRS = ["su", "ua", "au"]
LEGAL_PAIRS = ["^s", "^u", "^$", *ROLE_PAIRS, "a$"]

_ASSIGNABLE = [pair for pair in LEGAL_PAIRS if pair[1] in "ua"]
_STATES = BEGIN + ROLE_INITIALS
# Maps each left child to its (right child, parent nonterminal) pairs.
_BINARY_RULES = {
    p + r: [(r + q, p + q) for q in _STATES + END]
    for p, r in product(_STATES, repeat=2)
}
_MAX_CHART_CELLS = 20_000

Cell = dict[str, tuple[int, str]]


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit operation; Keep is free. A truncated turn that is not deleted adds ``truncated``."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self) -> None:
        if min(astuple(self)) < 0 or self.insert == 0:
            raise ValueError(
                "No cost can be negative, and an insertion cannot be free."
            )


class Parser:
    """CYK parser that evaluates all spans and splits within chunks of ``chart_turns`` turns.

    The rules are associative, so every split of a span yields the same cell. Longer spans therefore need only one
    split each, and runtime is linear in the number of turns. Cells are cached by span and reused across conversations.
    """

    def __init__(self, costs: EditCosts = EditCosts(), chart_turns: int = 12):
        self._costs = costs
        self._chart_turns = chart_turns
        self._chart: dict[str, Cell] = {}

    def parse(self, turns: str) -> Cell:
        starts = range(0, len(turns), self._chart_turns)
        return join_cells(
            [
                self._fill_chart(turns[start : start + self._chart_turns])
                for start in starts
            ]
        )

    def _fill_chart(self, turns: str) -> Cell:
        chart = self._chart
        if turns in chart:
            return chart[turns]
        if len(chart) > _MAX_CHART_CELLS:
            chart.clear()
        chart.update(
            {
                turn: self._close(self._terminal(turn))
                for turn in turns
                if turn not in chart
            }
        )
        for length in range(2, len(turns) + 1):
            for span in (
                turns[start : start + length]
                for start in range(len(turns) - length + 1)
            ):
                if span not in chart:
                    chart[span] = _combine_splits(
                        (chart[span[:split]], chart[span[split:]])
                        for split in range(1, length)
                    )
        return chart[turns]

    def _terminal(self, turn: str) -> Cell:
        if turn == BEGIN:
            return {BEGIN * 2: (0, "")}
        if turn == END:
            return {pair: (0, "") for pair in LEGAL_PAIRS if pair[1] == END}
        cell = {state * 2: (self._costs.delete, "D") for state in _STATES}
        if turn != DOOMED:
            penalty = self._costs.truncated if turn.isupper() else 0
            cell |= {pair: (self._costs.rerole + penalty, "R") for pair in _ASSIGNABLE}
            cell |= {
                pair: (penalty, "K") for pair in LEGAL_PAIRS if pair[1] == turn.lower()
            }
        return cell

    def _close(self, cell: Cell) -> Cell:
        """Compute the cell's closure by prepending insertions until no nonterminal is added or improved."""
        maybe_insert = {state * 2: (0, "") for state in _STATES} | dict.fromkeys(
            _ASSIGNABLE, (self._costs.insert, "I")
        )
        while (expanded := _combine_splits([(maybe_insert, cell)])) != cell:
            cell = expanded
        return cell


def join_cells(cells: Sequence[Cell]) -> Cell:
    """Merge the cells of adjacent spans into one with a pairwise tree reduction."""
    while len(cells) > 1:
        cells = [
            _combine_splits([pair]) if len(pair) == 2 else pair[0]
            for pair in batched(cells, 2)
        ]
    return cells[0]


def compact_cell(cell: Cell) -> Cell:
    """Return the cell with each edit script replaced by a letter encoding its rank, followed by its nonterminal.

    Joining compacted cells selects the same derivations, and the combined script records the nonterminal chosen
    from each cell.
    """
    ranked = sorted(cell, key=lambda symbol: cell[symbol][1])
    return {
        symbol: (cell[symbol][0], chr(ord("A") + rank) + symbol)
        for rank, symbol in enumerate(ranked)
    }


def _combine_splits(splits: Iterable[tuple[Cell, Cell]]) -> Cell:
    cell: Cell = {}
    for left, right in splits:
        for left_symbol, (cost, edits) in left.items():
            for right_symbol, symbol in _BINARY_RULES[left_symbol]:
                if right_entry := right.get(right_symbol):
                    candidate = (cost + right_entry[0], edits + right_entry[1])
                    cell[symbol] = min(cell.get(symbol, candidate), candidate)
    return cell

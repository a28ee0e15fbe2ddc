"""Complementary cell suppression: hide additional cells so that primary suppressions cannot be inferred.

A two-way table with totals can be modeled as a flow network whose nodes are the sums and whose edges are the cells.
A suppressed cell is protected if and only if one unit of flow can be pushed around a cycle of suppressed cells that
contains it, incrementing forward edges and decrementing backward edges without violating publicly known bounds
(Cox, "Network models for complementary cell suppression", 1995).
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple


class TableCell(NamedTuple):
    """An edge between two sums. `cost` is the information lost by suppressing it; a `primary` is always suppressed."""

    source: str
    target: str
    can_rise: bool
    can_fall: bool
    cost: float
    primary: bool


def find_complementary_suppressions(cells: Sequence[TableCell]) -> set[int]:
    """Return the indices of a non-redundant set of complementary suppressions that protects every primary cell.

    Each primary cell is greedily assigned the cycle with the lowest incremental cost. Later cycles often make earlier
    suppressions redundant, so a second pass removes those one at a time, highest cost first.
    """
    graph = _SuppressionGraph(cells)
    primaries = [idx for idx, cell in enumerate(cells) if cell.primary]
    suppressed, cycles = set(primaries), {}
    for primary in primaries:
        cycles[primary] = graph.cheapest_cycle(primary, suppressed, may_hide=True)
        if cycles[primary] is None:
            raise ValueError(f"Nothing can protect {cells[primary]}.")
        suppressed |= cycles[primary]

    for candidate in sorted(
        suppressed.difference(primaries), key=lambda idx: (-cells[idx].cost, idx)
    ):
        suppressed.remove(candidate)
        for primary in [
            primary for primary, cycle in cycles.items() if candidate in cycle
        ]:
            alternate_cycle = graph.cheapest_cycle(primary, suppressed, may_hide=False)
            if alternate_cycle is None:
                suppressed.add(candidate)
                break
            cycles[primary] = alternate_cycle
    return suppressed.difference(primaries)


class _SuppressionGraph:
    def __init__(self, cells: Sequence[TableCell]):
        self._figures = cells
        self._moves = defaultdict(list)
        for idx, cell in enumerate(cells):
            for start, end in _directions(cell):
                self._moves[start].append((end, idx))

    def cheapest_cycle(
        self, cell_idx: int, suppressed: set[int], may_hide: bool
    ) -> set[int] | None:
        """Return the other cells on the cheapest cycle through `cell_idx`, using Dijkstra in each allowed direction."""
        frontier = sorted(
            (0.0, 0, end, start, ())
            for start, end in _directions(self._figures[cell_idx])
        )
        visited = set()
        while frontier:
            cost, steps, node, goal, path = heapq.heappop(frontier)
            if node == goal:
                return set(path)
            if (node, goal) not in visited:
                visited.add((node, goal))
                for neighbor, idx in self._moves[node]:
                    if (
                        idx != cell_idx
                        and (may_hide or idx in suppressed)
                        and (neighbor, goal) not in visited
                    ):
                        edge_cost = 0 if idx in suppressed else self._figures[idx].cost
                        heapq.heappush(
                            frontier,
                            (cost + edge_cost, steps + 1, neighbor, goal, (*path, idx)),
                        )
        return None


def _directions(cell: TableCell) -> list[tuple[str, str]]:
    return [(cell.source, cell.target)] * cell.can_rise + [
        (cell.target, cell.source)
    ] * cell.can_fall

"""Compare jobs that are hard to express in SQL against brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import count, product

import numpy as np
import pytest

from earlytally.plans.analyses.raking import raked_early_vote
from earlytally.plans.audits.disclosure import (
    complementary_suppression,
    suppression_leak_audit,
)
from earlytally.plans.audits.places import unmapped_localities
from earlytally.plans.statements import load_statement
from tests.brute_force import nearest_name
from tests.support import (
    read_column,
    in_order,
    collect_sorted_rows,
    fetch_sql_rows,
    write_tables,
)

LEVEL_KEYS = {
    "state": [],
    "district": ["CD"],
    "county": ["CountyName"],
    "district_county": ["CD", "CountyName"],
    "precinct": ["CD", "CountyName", "PrecinctName"],
}


@pytest.fixture(params=["sample", "dirty"])
def tables(request):
    return request.getfixturevalue(request.param)


def write_tables_with_cells(folder, cell_counts: dict[tuple, int]) -> str:
    """Write tables with the given returned-ballot count per (district, county), split over up to two precincts."""
    locations = [
        (*cell, f"precinct {i % 2}")
        for cell, size in cell_counts.items()
        for i in range(size)
    ]
    ballots = [
        (
            voter_id,
            "fall",
            "Marked",
            "2026-10-01",
            "False",
            county,
            precinct,
            district,
            "2026-10-02",
        )
        for voter_id, (district, county, precinct) in enumerate(locations)
    ]
    return write_tables(
        folder,
        ballots=ballots,
        locality_map=list({(county, county) for _, county in cell_counts}),
    )


def hidden_cells(folder: str) -> dict[tuple, int]:
    return {
        (district, county): size
        for district, county, size in fetch_sql_rows(
            folder, load_statement("hidden_cells")
        )
    }


def test_unmapped_localities(spark, tables):
    mapped_names = set(read_column(tables, "locality_map", "locality_name")) - {None}
    ledger_counts = Counter(read_column(tables, "ballots", "locality_name"))
    expected = [
        (name, ledger_counts[name], *nearest_name(name, mapped_names, 2))
        for name in ledger_counts.keys() - mapped_names - {None}
    ]
    assert collect_sorted_rows(unmapped_localities(spark, tables)) == in_order(expected)


def test_leak_audit_exposes_chain_from_endpoints_but_not_cycle(spark, tmp_path):
    chain = {("1", "a"): 1, ("2", "a"): 2, ("2", "b"): 3, ("3", "b"): 2, ("3", "c"): 1}
    cycle = {(district, county): None for district in "89" for county in "yz"}
    leaks_df = suppression_leak_audit(
        spark, write_tables_with_cells(tmp_path, dict.fromkeys(chain | cycle, 2))
    )
    assert {
        (row.CD, row.CountyName): row.exposed_round for row in leaks_df.collect()
    } == chain | cycle


def belongs_to_figure(row, figure) -> bool:
    return all(row[key] == figure[key] for key in LEVEL_KEYS[figure.level])


class DisclosureAttacker:
    """Simulate an attacker who knows the published figures, which precinct rows are nonzero and which cells are small."""

    def __init__(self, figures: list, suppressed: set):
        self.figures = figures
        self.unknowns = [
            row for row in figures if row in suppressed and row.level == "precinct"
        ]
        self.terms = np.array(
            [
                [belongs_to_figure(row, figure) for row in self.unknowns]
                for figure in figures
            ],
            float,
        )
        self.fixed = np.array([figure not in suppressed for figure in figures])
        self.true = np.array([figure.ballots for figure in figures])
        self.sized = np.array(
            [
                figure.level == "district_county" and None not in figure[1:3]
                for figure in figures
            ]
        )

    def fitting(self, perturbations: np.ndarray) -> np.ndarray:
        """Return all figure values for each perturbation of the suppressed precinct rows that meets the known constraints."""
        perturbed = self.true + perturbations @ self.terms.T
        is_feasible = (perturbed == self.true)[:, self.fixed].all(axis=1) & (
            perturbed >= np.minimum(self.true, 1)
        ).all(axis=1)
        return perturbed[
            is_feasible
            & ((perturbed < 10) == (self.true < 10))[:, self.sized].all(axis=1)
        ]

    def pinned(self, perturbations: np.ndarray) -> list:
        """Return the primary-suppressed cells whose value is the same under every feasible perturbation given."""
        feasible_values = np.vstack((self.true, self.fitting(perturbations)))
        return [
            figure
            for figure, value_range in zip(
                self.figures, np.ptp(feasible_values, axis=0)
            )
            if figure.suppression == "primary" and not value_range
        ]


def propose_cycle_perturbations(attacker: DisclosureAttacker) -> np.ndarray:
    """Generate candidate perturbations that add or remove one ballot and offset it along a cycle of suppressed figures."""
    adjacency = defaultdict(list)
    for figure in (
        figure
        for figure in attacker.figures
        if figure.suppression and figure.level != "precinct"
    ):
        county = ("county", figure.CountyName)
        district = ("district", figure.CD)
        endpoints = {
            "county": (("county", None), county),
            "district": (district, ("district", None)),
            "state": (district, county),
        }
        start, end = endpoints.get(figure.level, (county, district))
        delta = np.array(
            [
                figure.level == "district_county" and belongs_to_figure(row, figure)
                for row in attacker.unknowns
            ],
            float,
        )
        is_bounded = figure.level == "district_county" and None not in figure[1:3]
        if not (is_bounded and figure.ballots == 9):
            adjacency[start].append((end, delta, figure))
        if (
            not (is_bounded and figure.ballots == 10)
            and delta @ [row.ballots for row in attacker.unknowns] != 1
        ):
            adjacency[end].append((start, -delta, figure))

    perturbations = [np.zeros(len(attacker.unknowns))]
    for start, (end, delta, figure) in [
        (start, edge) for start, edges in adjacency.items() for edge in edges
    ]:
        path_deltas, queue = {end: delta}, [end]
        for node in queue:
            for neighbor, edge_delta, edge_figure in adjacency[node]:
                if edge_figure is not figure and neighbor not in path_deltas:
                    path_deltas[neighbor] = path_deltas[node] + edge_delta
                    queue.append(neighbor)
        perturbations.append(path_deltas.get(start, perturbations[0]))
    return np.array(perturbations)


def generate_random_cells(seed: int) -> dict[tuple, int]:
    rng = random.Random(seed)
    return {
        (rng.choice([*"123", None]), rng.choice([*"abcd", None])): rng.choice(
            [1, 3, 12]
        )
        for _ in range(8)
    }


SMALL_TABLES = {
    "one cell": {("1", "a"): 3},
    "one district": {("1", "a"): 3, ("1", "b"): 20},
    "a county of one-ballot cells": {
        ("1", "a"): 1,
        ("2", "a"): 1,
        ("3", "a"): 30,
        **{(cd, "b"): 20 for cd in "123"},
    },
    "cells at the threshold": {
        ("1", "a"): 9,
        ("2", "a"): 9,
        ("1", "b"): 10,
        ("2", "b"): 10,
    },
    "only unknown places": {(None, None): 3, ("1", "a"): 20},
    "two squares and a bridge": dict.fromkeys(
        [*zip("1122", "abab"), *zip("3344", "cdcd"), ("2", "c")], 2
    ),
    **{f"random {seed}": generate_random_cells(seed) for seed in range(2)},
}


@pytest.mark.parametrize("name", SMALL_TABLES)
def test_complementary_suppression_is_sufficient_and_minimal(spark, tmp_path, name):
    figures = complementary_suppression(
        spark, write_tables_with_cells(tmp_path, SMALL_TABLES[name])
    ).collect()

    def find_disclosed_cells(suppressed: set) -> list:
        attacker = DisclosureAttacker(figures, suppressed)
        return attacker.pinned(
            np.array(list(product((-1, 0, 1), repeat=len(attacker.unknowns))))
        )

    suppressed = {row for row in figures if row.suppression}
    assert find_disclosed_cells(suppressed) == []
    assert all(
        find_disclosed_cells(suppressed - {row})
        for row in suppressed
        if row.suppression == "complementary"
    )
    if name == "a county of one-ballot cells":
        assert {row.level for row in suppressed} == {"precinct", "district_county"}

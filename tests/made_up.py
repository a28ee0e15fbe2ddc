"""Synthetic input tables for tests. No row describes a real voter."""

import random
from datetime import datetime, timedelta

_COMPARISON_SETTINGS = (
    "F22",
    "Fall 2022",
    "F24",
    "Fall 2024",
    "F25",
    "Fall 2025",
    "2025-11-04",
)
FALL = ("fall", "2026-11-03", "2026-09-18", "Fall 2026", "F26", *_COMPARISON_SETTINGS)
CYCLES = [
    FALL,
    ("spring", "2026-04-21", "2026-03-06"),
    ("winter", "2027-02-16", "2027-01-01", "Winter 2027"),
]

# Small enough to compute the expected reports by hand. Each ballot row exercises one business rule.
EXAMPLE_TABLES = {
    "ballots": [
        (*row, "2026-10-20 05:00:00")
        for row in [
            (
                1,
                "fall",
                "Marked",
                "2026-09-10 08:00:00",
                "False",
                "ALDER CO",
                "r1",
                "01",
            ),  # before voting opened
            (
                1,
                "fall",
                "On Machine",
                "2026-10-01 09:00:00",
                "False",
                "ALDER CO",
                "r1",
                "01",
            ),  # newer, lower priority
            (
                2,
                "fall",
                "On Machine",
                "2026-09-19 09:00:00",
                "False",
                "ALDER CO",
                "r1",
                "01",
            ),
            (
                2,
                "fall",
                "On Machine",
                "2026-09-21 09:00:00",
                "False",
                "ALDER CO",
                "r1",
                "01",
            ),  # latest row is kept
            (
                3,
                "fall",
                "Pre-Processed",
                "2026-09-18 00:00:00",
                "False",
                "ALDER CO",
                "r2",
                "01",
            ),  # score exactly 50
            (
                3,
                "fall",
                "Deleted",
                "2026-10-02 09:00:00",
                "False",
                "ALDER CO",
                "r2",
                "01",
            ),
            (
                4,
                "fall",
                "On Machine",
                "2026-10-20 06:00:00",
                "False",
                "BIRCH CO",
                "r1",
                "02",
            ),  # on the run date
            (
                5,
                "fall",
                "Unmarked",
                None,
                "True",
                "BIRCH CO",
                "r1",
                "02",
            ),  # outstanding, without a score
            (
                6,
                "fall",
                "Marked",
                "2026-10-19 23:59:59",
                "False",
                "BIRCH CO",
                "r1",
                "2",
            ),  # unpadded district
            (
                7,
                "fall",
                "Marked",
                None,
                "True",
                "BIRCH CO",
                "r2",
                "02",
            ),  # both mail and outstanding
            (
                7,
                "fall",
                "On Machine",
                "2026-10-05 09:00:00",
                "False",
                "BIRCH CO",
                "r2",
                "02",
            ),  # dated, lower priority
            (
                8,
                "fall",
                "Issued",
                None,
                "True",
                "ALDER CO",
                "r2",
                "01",
            ),  # status with no defined priority
            (
                9,
                "fall",
                "Issued",
                None,
                "False",
                "CEDAR CO",
                "r1",
                "03",
            ),  # neither returned nor outstanding
            (10, "fall", None, "2026-10-01 09:00:00", "False", "CEDAR CO", "r1", "03"),
            (10, "fall", "Not Issued", None, "True", "CEDAR CO", "r1", "03"),
            (
                11,
                "fall",
                "Marked",
                "2026-09-21 10:00:00",
                "False",
                "ALDER CO",
                "r9",
                "01",
            ),  # not in the voter file
            (
                12,
                "fall",
                "On Machine",
                "2026-09-21 11:00:00",
                "False",
                "NOWHERE",
                "r1",
                None,
            ),  # no county or district
            (
                13,
                "spring",
                "Marked",
                "2026-04-01 09:00:00",
                "False",
                "ALDER CO",
                "r1",
                "01",
            ),
            (
                13,
                None,
                "Marked",
                "2026-12-01 09:00:00",
                "False",
                "ALDER CO",
                "r1",
                "01",
            ),  # never the active election
        ]
    ],
    "voters": [
        (1, 101, "Alder", "A1", "sd", 10, "001", "White (high)"),
        (2, 102, "Alder", "A1", "lr", 90, "001", "Black (low)"),
        (3, 103, "Alder", "A2", "nd", 50, "001", "Hispanic"),
        (4, 104, "Birch", "B1", "U", 49.9, "002", "Asian"),
        (5, 105, "Birch", "B1", "I", None, "002", None),
        (6, 106, "Birch", "B1", "xx", 80, "002", "Uncoded"),
        (7, 107, "Birch", "B2", "ld", None, "002", "White"),
        (8, 108, "Alder", "A2", "sr", 5, "001", "White"),
        (9, 109, "Cedar", "C1", None, 70, "003", "Black"),
        (10, 110, "Cedar", "C1", "sd", 99, "n/a", "White"),
        (13, 113, "Alder", "A1", "sd", 95, "001", "White"),
    ],
    "locality_map": [
        ("ALDER CO", "Alder"),
        ("BIRCH CO", "Birch"),
        ("CEDAR CO", "Cedar"),
    ],
    "baseline_turnout": [
        (1, "1", "True"),
        (1, "1", "True"),
        (2, "01", "TrueX"),
        (3, "1", "False"),
        (99, "0", "True"),
    ],
    "extra_turnout": [(1, "True"), (5, "True"), (98, "True"), (2, "False")],
    "prior_ballots": [
        (1, "Marked", "2025-10-20 23:00:00", "01"),  # on the cutoff day
        (
            2,
            "On Machine",
            "2025-10-01 09:00:00",
            "01",
        ),  # before the cutoff, but the higher-priority row is after it
        (2, "Marked", "2025-10-21 09:00:00", "01"),
        (97, "Marked", "2025-10-01 09:00:00", "02"),
    ],
    "election_cycles": CYCLES,
}

_STATUSES = ["Marked", "Pre-Processed", "On Machine", "Issued"] * 4
_STATUSES += [
    "Unmarked",
    "Deleted",
    "Not Issued",
    "Late",
    "marked ",
    "deleted ",
    "",
    None,
]
_DISTRICTS = [
    *["01", "02", "05"] * 5,
    "2",
    " 02 ",
    "+002",
    "00",
    "100",
    "-1",
    "7.0",
    "n/a",
    "3\n",
    "٣",
    "",
    None,
]
_COUNTIES = [
    *["Alder", "Millbrook", "Véloquay"] * 3,
    "Véloquay",
    "ALDER",
    "Alder ",
    "a/b=c",
    "",
    None,
]
_LOCALITIES = ["ALDER CO", "MILLBROOK CO", "VÉLOQUAY CO"] * 3
_LOCALITIES += ["TWICE", "SPLIT", "alder co ", "ALDR CO", "NOWHERE", "", None]
_PRECINCTS = [
    *["East", "Sawmill"] * 4,
    "MILL",
    "x" * 3000,
    "\U0001f5f3",
    "Ａ",
    "",
    None,
]
_PARTIES = ["sd", "ld", "sr", "lr", "nd", "nd", "U", "I", "u", "SD ", "ot", "", None]
_SCORES = [
    0.0,
    5.0,
    20.5,
    49.99,
    50.0,
    50.0,
    77.25,
    100.0,
    -1.0,
    999.0,
    float("nan"),
    None,
]
_RACES = [
    "White (high)",
    "White",
    "Black (low)",
    "Hispanic",
    "Asian (mid)",
    "white",
    " Asian",
    "",
    None,
]
_FLAGS = ["True", "True", "True\r", "False", "False", "TRUE", " True", "", None]
# A mix of valid and deliberately malformed CSV fields.
_ID_FIELDS = [*["17", '"42"', "", "007"] * 4, "-1", "1e3", " 5", "1" * 19, "٣"]
_TIME_FIELDS = ["2026-10-01 09:30:00", '"2026-03-08 02:30:00"', ""] * 5
_TIME_FIELDS += [
    "2026-02-30 00:00:00",
    "2026-10-01 24:00:00",
    "2026-10-01",
    "2026-10-01T09:30:00",
]
_TEXT_FIELDS = ["fall", '"a, b"', '"say ""no"""', '""', " pad ", "é", "back\\slash"] * 8
_TEXT_FIELDS += ['"open', 'in"side', '"a"b', "a,b"]


def generate_dirty_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate random tables with many nulls, ties, duplicates and dirty strings, and a hot key in ~20% of rows."""
    rng = random.Random(seed)
    choice = rng.choice

    def generate_voter_id() -> int | None:
        return choice(
            [7, 7, choice([None, 0, -(2**63), 2**63 - 1]), *[rng.randrange(1, 260)] * 7]
        )

    def generate_timestamp(year: int) -> datetime:
        return datetime(year, 9, 10) + timedelta(
            days=rng.randrange(62), hours=choice([0, 0, 5, 23])
        )

    def generate_ballot() -> tuple:
        received_at = generate_timestamp(2026)
        loaded_at = received_at.replace(hour=5) + timedelta(
            days=choice([1, 1, 2, 7, 8, 25, -20])
        )
        election = choice([*["fall"] * 12, "spring", "spring", "Fall ", "", None])
        if election != "fall":
            received_at = min(received_at, datetime(2026, 11, 1))
        geography = (
            choice(_LOCALITIES),
            choice(_PRECINCTS),
            choice([*_DISTRICTS, *["01"] * 15]),
        )
        return (
            generate_voter_id(),
            election,
            choice(_STATUSES),
            choice([received_at, received_at, None]),
            choice(_FLAGS),
            *geography,
            loaded_at,
        )

    def generate_voter() -> tuple:
        file_id = choice([None, *[rng.randrange(700)] * 9])
        return (
            generate_voter_id(),
            file_id,
            *map(
                choice, (_COUNTIES, _PRECINCTS, _PARTIES, _SCORES, _DISTRICTS, _RACES)
            ),
        )

    def generate_csv_line() -> str:
        fields = [
            choice(_ID_FIELDS),
            choice(_TEXT_FIELDS),
            choice(_TEXT_FIELDS),
            choice(_TIME_FIELDS),
        ]
        record = ",".join(fields + [choice(_TEXT_FIELDS) for _ in range(4)])
        edge_cases = [
            "",
            " ",
            "voter_id,election_name",
            '"voter_id",a,b,c,d,e,f,g',
            record[:20],
            record + ",",
        ]
        return choice([record] * 10 + edge_cases)

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        return rows + rng.sample(rows, len(rows) // 10)

    ballots = add_duplicates([generate_ballot() for _ in range(900)])
    redelivered_ballots = [
        (*row[:-1], row[-1] + timedelta(days=choice([1, 6, 18])))
        for row in rng.sample(ballots, 150)
    ]
    change_types = ["upsert", "upsert", "upsert", "delete", "UPSERT", None]
    return {
        "ballots": ballots + redelivered_ballots,
        "voters": add_duplicates([generate_voter() for _ in range(450)]),
        "locality_map": [
            *[
                ("ALDER CO", "Alder"),
                ("MILLBROOK CO", "Millbrook"),
                ("VÉLOQUAY CO", "Véloquay"),
                ("SILENT", None),
            ],
            *[
                ("TWICE", "Alder"),
                ("TWICE", "Alder"),
                ("SPLIT", "Alder"),
                ("SPLIT", "Birch"),
                (None, "Birch"),
            ],
        ],
        "baseline_turnout": add_duplicates(
            [
                (generate_voter_id(), choice(_DISTRICTS), choice(_FLAGS))
                for _ in range(200)
            ]
        ),
        "extra_turnout": add_duplicates(
            [(generate_voter_id(), choice(_FLAGS)) for _ in range(200)]
        ),
        "prior_ballots": [
            (
                generate_voter_id(),
                choice(_STATUSES),
                choice([generate_timestamp(2025), generate_timestamp(2025), None]),
                choice(_DISTRICTS),
            )
            for _ in range(400)
        ],
        "election_cycles": CYCLES,
        "ledger_lines": [
            (i, choice(["a.csv", "A.csv", "", "x/y=z"]), generate_csv_line())
            for i in range(400)
        ],
        "voter_updates": add_duplicates(
            [
                (i, generate_timestamp(2026), choice(change_types), *generate_voter())
                for i in range(300)
            ]
        ),
    }

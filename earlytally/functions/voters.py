"""Column expressions that validate and classify voter records."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from earlytally.config import CODES, RACE_GROUPS, WITHHELD_ID, Codes
from earlytally.functions.literals import one_of, quoted

# An integer from 1 to 99, with an optional plus sign, leading zeros and surrounding spaces.
_DISTRICT_NUMBER = r"\A *\+?0*([1-9][0-9]?) *\z"


def has_valid_voter_id() -> Column:
    """True if the voter id identifies one person, meaning it is neither null nor withheld."""
    return F.expr(f"voter_id != {WITHHELD_ID}")


def party_lean(codes: Codes = CODES) -> Column:
    """Return 'Dem', 'Rep' or 'Unknown'. A score equal to the threshold is 'Dem'; null and NaN scores are ignored."""
    return F.expr(f"""
        CASE
            WHEN {one_of("likely_party", codes.dem_parties)} THEN 'Dem'
            WHEN {one_of("likely_party", codes.rep_parties)} THEN 'Rep'
            WHEN {one_of("likely_party", codes.scored_parties)} AND nanvl(support_score, NULL) IS NOT NULL
                THEN IF(support_score >= {codes.score_threshold}D, 'Dem', 'Rep')
            ELSE 'Unknown'
        END
        """)


def lean_or_unknown() -> Column:
    """Return the lean, filling nulls from an outer join to the voter file with 'Unknown'."""
    return F.expr("coalesce(lean, 'Unknown')")


def has_valid_score() -> Column:
    """True if the support score is in [0, 100]. Source files use out-of-range values to mean "not scored"."""
    return F.expr("support_score >= 0 AND support_score <= 100")


def race_group() -> Column:
    """Map a modeled race name to its reporting group, ignoring any confidence suffix."""
    branches = [
        f"WHEN startswith(race_name, '{prefix}') THEN '{group}'"
        for prefix, group in RACE_GROUPS.items()
    ]
    return F.expr(f"CASE {' '.join(branches)} ELSE 'Other' END")


def clean_district(code_col: str = "district_code") -> Column:
    """Normalize the district code to two digits, or null if it is not an integer from 1 to 99."""
    number = (
        f"TRY_CAST(regexp_extract({code_col}, {quoted(_DISTRICT_NUMBER)}, 1) AS INT)"
    )
    return F.expr(f"lpad(CAST({number} AS STRING), 2, '0')")

"""Deduplicated, classified voter profiles for analyses that count distinct voters rather than rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earlytally.config import CODES, Codes
from earlytally.functions.ordering import desc_integer_keys, asc_nulls_last_keys
from earlytally.functions.voters import clean_district, party_lean, race_group

# Record attributes in tie-break order, and the last attribute that each derived column depends on.
_ATTRIBUTES = (
    "county_name",
    "precinct_name",
    "likely_party",
    "support_score",
    "district_code",
    "race_name",
)
_SOURCE_COLUMNS = {
    "lean": "support_score",
    "district": "district_code",
    "race": "race_name",
}


def record_rank(columns: Sequence[str]) -> Column:
    """Build a struct sort key that orders a voter's latest record first, with attributes as tiebreakers.

    The struct ends at the last attribute that `columns` need. Later ones cannot affect the result, so they are pruned.
    """
    last_index = max(
        _ATTRIBUTES.index(_SOURCE_COLUMNS.get(name, name)) for name in columns
    )
    tiebreakers = [
        field
        for name in _ATTRIBUTES[: last_index + 1]
        for field in asc_nulls_last_keys(name)
    ]
    return F.struct(*desc_integer_keys("voter_file_id"), *tiebreakers)


def profiles(
    voters: DataFrame, columns: Sequence[str], codes: Codes = CODES
) -> DataFrame:
    """Select `columns` from each voter's latest record: any raw attribute, `lean`, `race` or cleaned `district`."""
    with_id = voters.filter("voter_id IS NOT NULL")
    latest = with_id.groupBy("voter_id").agg(
        F.min(record_rank(columns)).alias("record")
    )
    derived_cols = {
        "lean": party_lean(codes),
        "district": clean_district(),
        "race": race_group(),
    }
    output_cols = [
        derived_cols[name].alias(name) if name in derived_cols else name
        for name in columns
    ]
    return latest.select("voter_id", "record.*").select("voter_id", *output_cols)


def with_turnout(voter_profiles: DataFrame, best_ballots: DataFrame) -> DataFrame:
    """Add `voted` and `method` (null for non-voters) to a table with one row per voter id."""
    returns = best_ballots.filter("returned").select("voter_id", "method")
    return voter_profiles.join(returns, "voter_id", "left").withColumn(
        "voted", F.isnotnull("method")
    )

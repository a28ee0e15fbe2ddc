"""Enrich ballots with party lean and location from the voter file and the locality map.

Both are left joins: unmatched ballots are kept, and duplicate join keys fan out into multiple rows. The duplicate key
audit shows how much this inflates the reports.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earlytally.config import CODES, Codes
from earlytally.functions.ballots import is_outstanding
from earlytally.functions.voters import lean_or_unknown, party_lean
from earlytally.operators.joins import salted_left_join

VOTER_PLACE = (
    "voter_file_id",
    "county_name AS file_county",
    "precinct_name AS file_precinct",
)


def attach_voters(
    best_ballots: DataFrame,
    voters: DataFrame,
    extra_exprs: Sequence[str] = (),
    skewed_ids: Sequence = (),
    codes: Codes = CODES,
) -> DataFrame:
    """Join best ballots to the voter file, adding `lean` and the voter file expressions in `extra_exprs`.

    The best ballots are already partitioned by voter id, so only the voter file is shuffled, after being projected
    to the required columns. `skewed_ids` is the result of `find_skewed_keys` on the voter file.
    """
    voter_attrs = voters.withColumn("lean", party_lean(codes)).selectExpr(
        "voter_id", "lean", *extra_exprs
    )
    joined = salted_left_join(
        best_ballots, voter_attrs, "voter_id", crowded_right=skewed_ids
    )
    return joined.withColumn("lean", lean_or_unknown())


def attach_places(
    ballots: DataFrame, locality_map: DataFrame, codes: Codes = CODES
) -> DataFrame:
    """Resolve county and precinct for ballots with the `VOTER_PLACE` columns, and add `outstanding`.

    Voter file values take precedence. The two fall back independently: county to the reporting office's county, and
    precinct to the ballot's precinct. Spark broadcasts the locality map if it is small and shuffles it otherwise.
    """
    offices = locality_map.withColumnRenamed("county_name", "office_county")
    resolved_cols = {
        "county_name": F.coalesce("file_county", "office_county"),
        "precinct_name": F.coalesce("file_precinct", "precinct_name"),
        "outstanding": is_outstanding(codes),
    }
    enriched = ballots.join(offices, "locality_name", "left").withColumns(resolved_cols)
    return enriched.drop("file_county", "file_precinct", "office_county")

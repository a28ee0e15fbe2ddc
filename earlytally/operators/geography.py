"""Geographic rollups of returned and outstanding ballots.

All measures are additive, so a rollup accepts any finer-grained input: ballot-level rows from `ballot_counts`, which
saves a shuffle when only one level is needed, or the precinct table, which can be reused across several levels.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earlytally.functions.text import map_labels
from earlytally.operators.counting import indicator_exprs, union_tables, sum_measures

PRECINCT_KEYS = ("CountyName", "PrecinctName", "CD")
CELL_KEYS = ("CD", "CountyName")

# Published measures and their conditions on enriched ballots. Vote counts require a receipt date; method counts do not.
MEASURES = {
    "TotalMatchedVoters": "voter_file_id IS NOT NULL",
    "DemVotedCount": "returned AND lean = 'Dem'",
    "RepVotedCount": "returned AND lean = 'Rep'",
    "UnknownVotedCount": "returned AND lean = 'Unknown'",
    "InPersonCount": "method = 'InPerson'",
    "MailCount": "method = 'Mail'",
    "InPersonDem": "method = 'InPerson' AND lean = 'Dem'",
    "InPersonRep": "method = 'InPerson' AND lean = 'Rep'",
    "MailDem": "method = 'Mail' AND lean = 'Dem'",
    "MailRep": "method = 'Mail' AND lean = 'Rep'",
    "DemOutCount": "outstanding AND lean = 'Dem'",
    "RepOutCount": "outstanding AND lean = 'Rep'",
    "UnknownOutCount": "outstanding AND lean = 'Unknown'",
    "VotedCount": "returned",
    "OutCount": "outstanding",
}


def returned_or_outstanding_count() -> Column:
    """Sum returned and outstanding ballots, giving the cell size used for thresholds."""
    return F.expr("VotedCount + OutCount")


def ballot_counts(enriched: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select each enriched ballot's location and a 0/1 indicator for every measure."""
    location_exprs = (
        "county_name AS CountyName",
        "precinct_name AS PrecinctName",
        "district_code AS CD",
    )
    return enriched.selectExpr(*keep, *location_exprs, *indicator_exprs(MEASURES))


def roll_up(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum every measure by `keys`. Null keys form their own group."""
    return counts.groupBy(*keys).agg(*sum_measures(MEASURES))


def aggregate_by_precinct(counts: DataFrame) -> DataFrame:
    return roll_up(counts, PRECINCT_KEYS)


def by_county(counts: DataFrame) -> DataFrame:
    """Aggregate by county. Null counties are excluded, so the rows may sum to less than the statewide total."""
    return roll_up(counts.filter("CountyName IS NOT NULL"), ["CountyName"])


def aggregate_by_district(counts: DataFrame, targets: Sequence[str]) -> DataFrame:
    """Aggregate by raw district code, and count each district's counties with returned or outstanding ballots."""
    cells = roll_up(counts.filter("CD IS NOT NULL"), CELL_KEYS)
    county_count = F.count_if(
        F.isnotnull("CountyName") & (returned_or_outstanding_count() > 0)
    )
    districts = cells.groupBy("CD").agg(
        *sum_measures(MEASURES), county_count.alias("CountyCount")
    )
    return districts.withColumn("Target", F.col("CD").isin(*targets))


def is_published_cell(min_ballots: int) -> Column:
    """Require non-null keys and a minimum size, even in target districts, as miscoded districts create tiny cells."""
    return (
        F.isnotnull("CD")
        & F.isnotnull("CountyName")
        & (returned_or_outstanding_count() >= max(min_ballots, 1))
    )


def aggregate_by_district_county(counts: DataFrame, min_ballots: int) -> DataFrame:
    return roll_up(counts, CELL_KEYS).filter(is_published_cell(min_ballots))


def aggregate_statewide(precincts: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Sum a precinct table and count its distinct counties and rows. Empty input yields zeros."""
    coverage_aggs = [
        F.count_distinct("CountyName").alias("CountyCount"),
        F.count("*").alias("PrecinctCount"),
    ]
    return precincts.groupBy(*within).agg(*sum_measures(MEASURES), *coverage_aggs)


def aggregate_by_level(
    counts: DataFrame, levels: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Compute several rollups in one pass with grouping sets; `levels` maps each `level` value to its grouping keys.

    A level with no keys produces a grand total row, even for empty input.
    """
    keys = list(
        dict.fromkeys(key for level_keys in levels.values() for key in level_keys)
    )
    level_names = {
        _grouping_id(keys, level_keys): name for name, level_keys in levels.items()
    }
    placeholder = counts.sparkSession.range(1, numPartitions=1).selectExpr(
        "false AS _real"
    )
    totals = (
        union_tables([counts.withColumn("_real", F.lit(True)), placeholder])
        .groupingSets([list(level_keys) for level_keys in levels.values()], *keys)
        .agg(
            F.grouping_id().cast("int").alias("_level"),
            F.max("_real").alias("_real"),
            *sum_measures(MEASURES)
        )
        .filter(F.col("_real") | (F.col("_level") == _grouping_id(keys, ())))
    )
    return totals.select(
        map_labels("_level", level_names).alias("level"), *keys, *MEASURES
    )


def _grouping_id(keys: Sequence[str], grouping_set: Sequence[str]) -> int:
    return sum(
        1 << bit for bit, key in enumerate(reversed(keys)) if key not in grouping_set
    )

"""Weight early voters to the registered electorate by iterative proportional fitting (raking).

Raking alternates between scaling by precinct and by race, so each weight is a precinct factor times a race factor. A
precinct's factor depends only on its own row and the five race factors. Each iteration is therefore one aggregation
over the precinct table, with no join, and only the five race factors carry over to the next iteration.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earlytally.config import RACES
from earlytally.operators.counting import conditional_counts
from earlytally.plans.season import Data, Season
from earlytally.workspace import materialize

# Conditions for the voter counts per precinct and race, which become columns such as `voted_White`.
_COUNT_CONDITIONS = {
    "on_file": "true",
    "voted": "voted",
    "dem": "voted AND lean = 'Dem'",
    "rep": "voted AND lean = 'Rep'",
}


def raked_early_vote(spark: SparkSession, data: Data, sweeps: int = 20) -> DataFrame:
    """Weight early voters to registration totals by precinct and race to adjust their party split for turnout bias."""
    conditions = {
        f"{measure}_{race}": f"{condition} AND race = '{race}'"
        for measure, condition in _COUNT_CONDITIONS.items()
        for race in RACES
    }
    precinct_keys = ["county_name", "precinct_name"]
    by_precinct = (
        Season.of(spark, data)
        .electorate(*precinct_keys, "lean", "race")
        .groupBy(*precinct_keys)
    )
    precincts = materialize(
        by_precinct.agg(
            F.count("*").alias("registered"), *conditional_counts(conditions)
        )
    )

    scaled_precincts, race_factors = precincts.withColumn(
        "factor", F.lit(1.0)
    ), dict.fromkeys(RACES, 1.0)
    for _ in range(sweeps):
        scaled_precincts = _with_precinct_factors(precincts, race_factors)
        race_factors = _compute_race_factors(scaled_precincts)

    stack_rows = [
        f"'{race}', voted_{race}, dem_{race}, rep_{race}, factor * {race_factors[race]!r}D"
        for race in RACES
    ]
    unpivot_expr = f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (race, voted, dem, rep, weight)"
    return (
        scaled_precincts.selectExpr(*precinct_keys, unpivot_expr)
        .filter("voted > 0")
        .withColumns(
            {
                "weighted_dem": F.expr("dem * weight"),
                "weighted_rep": F.expr("rep * weight"),
            }
        )
        .drop("dem", "rep")
    )


def _with_precinct_factors(
    precincts: DataFrame, race_factors: Mapping[str, float]
) -> DataFrame:
    """Add a `factor` column that scales each precinct's weights to sum to its registered voter count."""
    weighted_sum = " + ".join(
        f"voted_{race} * {factor!r}D" for race, factor in race_factors.items()
    )
    return precincts.withColumn(
        "factor", F.expr(f"try_divide(registered, {weighted_sum})")
    )


def _compute_race_factors(scaled_precincts: DataFrame) -> dict[str, float]:
    """Return the factor that scales each race's weights to its registered total, or 1 if it has no early voters."""
    factors = scaled_precincts.selectExpr(
        *(
            f"try_divide(sum(on_file_{race}), sum(voted_{race} * factor))"
            for race in RACES
        )
    )
    return {race: factor or 1.0 for race, factor in zip(RACES, factors.first())}

"""Impute missing voter support scores to reduce the number of ballots with an unknown party lean."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earlytally.functions.voters import has_valid_score
from earlytally.plans.models.holdout import is_holdout, report_metrics
from earlytally.plans.season import Data, Season
from earlytally.sinks.outputs import write_table
from earlytally.workspace import cached, resolve_output_dir

_MIDPOINT = 50.0
# Model terms from coarse to fine, as (grouping keys, shrinkage). Shrinkage is a pseudo-count of voters with zero effect.
_TERMS = {
    "party": (("party",), 1),
    "county": (("party", "county_name"), 20),
    "precinct": (("county_name", "precinct_name"), 20),
}
_CATEGORIES = ("party", "county_name", "precinct_name")


def support_score_imputation(
    spark: SparkSession, data: Data, out_dir: str | None = None
) -> DataFrame:
    """Predict each voter's support score from party code, county and precinct. The voter's own score is not a feature.

    The model is additive: each effect is the shrunken mean of the residuals from the coarser terms. There are too many
    precincts for a single coefficient vector, so `model` is saved as one table per term and applied with joins.
    Categories not seen in training have zero effect.
    """
    out_dir = resolve_output_dir(spark, out_dir, "imputation")
    known_score = F.when(has_valid_score(), F.col("support_score"))
    profiles = Season.of(spark, data).profiles(
        "county_name", "precinct_name", "likely_party", "support_score"
    )
    voters = profiles.select(
        "voter_id",
        (known_score.isNotNull() & is_holdout()).alias("holdout"),
        known_score.alias("known_score"),
        F.trim("likely_party").alias("party"),
        "county_name",
        "precinct_name",
    )
    examples = write_table(voters.fillna("", list(_CATEGORIES)), out_dir, "examples")
    scored_df = examples.withColumn("estimate", F.lit(_MIDPOINT))
    for effects in _fit(
        examples.filter("known_score IS NOT NULL AND NOT holdout"), f"{out_dir}/model"
    ):
        scored_df = _add_effects(scored_df, effects)
    prediction_expr = "greatest(0, least(100, estimate)) AS predicted_score"
    scores = write_table(
        scored_df.selectExpr("voter_id", "holdout", "known_score", prediction_expr),
        out_dir,
        "scores",
    )

    metrics = scores.filter("holdout").selectExpr(
        "count(*) AS holdout_rows",
        "sqrt(avg(pow(predicted_score - known_score, 2))) AS root_mean_squared_error",
        "avg(predicted_score - known_score) AS mean_error",
        "stddev_pop(known_score) AS score_spread",
    )
    report_metrics(metrics, out_dir, "support_score")
    return scores


def _fit(train_df: DataFrame, model_dir: str) -> list[DataFrame]:
    """Fit the terms sequentially, write each effects table and return the saved tables."""
    group_totals = train_df.groupBy(*_CATEGORIES).agg(
        F.count("*").alias("voters"), F.sum("known_score").alias("total")
    )
    effect_tables = []
    with cached(group_totals.withColumn("estimate", F.lit(_MIDPOINT))) as fitted_df:
        for name, (keys, shrinkage) in _TERMS.items():
            effect = F.expr(
                f"sum(total - voters * estimate) / (sum(voters) + {shrinkage}) AS effect"
            )
            effect_tables.append(
                write_table(fitted_df.groupBy(*keys).agg(effect), model_dir, name)
            )
            fitted_df = _add_effects(fitted_df, effect_tables[-1])
    return effect_tables


def _add_effects(rows: DataFrame, effects: DataFrame) -> DataFrame:
    joined_df = rows.join(
        effects, [name for name in effects.columns if name != "effect"], "left"
    )
    return joined_df.withColumn(
        "estimate", F.expr("estimate + coalesce(effect, 0)")
    ).drop("effect")

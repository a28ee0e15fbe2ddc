"""Propensity models for early voting and mail ballot returns."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earlytally.functions.ballots import (
    has_status,
    is_live,
    status_priority,
    voted_early,
)
from earlytally.functions.dates import load_date
from earlytally.functions.voters import has_valid_voter_id
from earlytally.operators.best_ballot import best_ballot_among
from earlytally.operators.counting import build_key_spine, union_tables
from earlytally.plans.models.holdout import (
    evaluate_classifier,
    is_holdout,
    report_metrics,
)
from earlytally.plans.season import Data, Season
from earlytally.sinks.outputs import write_and_swap, write_table
from earlytally.workspace import resolve_output_dir

_HISTORY_FEATURES = ("baseline", "extra", "prior")
_VOTER_FILE_FEATURES = ("likely_party", "race")
# Feature hashing fixes the number of coefficients, regardless of voter count or feature cardinality.
_NUM_HASHED_FEATURES = 2**14


def early_vote_propensity(
    spark: SparkSession, data: Data, out_dir: str | None = None
) -> DataFrame:
    """Predict each registered voter's probability of voting early.

    Features come from past turnout and the voter file, never from the current ledger.
    """
    season = Season.of(
        spark, data, "voters", "prior_ballots", "baseline_turnout", "extra_turnout"
    )
    examples = season.electorate(*_VOTER_FILE_FEATURES, "county_name").join(
        _build_vote_history(season), "voter_id", "left"
    )
    features = [*_HISTORY_FEATURES, *_VOTER_FILE_FEATURES, "county_name"]
    return _train_and_score(
        examples, features, "voted", resolve_output_dir(spark, out_dir, "propensity")
    )


def mail_return_model(
    spark: SparkSession, data: Data, out_dir: str | None = None
) -> DataFrame:
    """Predict the probability that each issued mail ballot is returned by mail, using features known at issue time."""
    season = Season.of(
        spark, data, "voters", "prior_ballots", "baseline_turnout", "extra_turnout"
    )
    is_issued = has_status(season.codes.issued_statuses)
    best_ballot = best_ballot_among(codes=season.codes)
    examples = (
        season.ledger()
        .filter(has_valid_voter_id())
        .groupBy("voter_id")
        .agg(
            F.trunc(F.min(F.when(is_issued, load_date())), "week").alias("issue_week"),
            F.bool_or(
                is_issued & F.col("ongoing").eqNullSafe(season.codes.true_flag)
            ).alias("standing_list"),
            (best_ballot["returned"] & (best_ballot["method"] == "Mail")).alias(
                "came_back"
            ),
        )
        .filter("issue_week IS NOT NULL")
        .join(season.profiles(*_VOTER_FILE_FEATURES), "voter_id", "left")
        .join(_build_vote_history(season), "voter_id", "left")
    )
    features = [
        *_HISTORY_FEATURES,
        *_VOTER_FILE_FEATURES,
        "issue_week",
        "standing_list",
    ]
    return _train_and_score(
        examples,
        features,
        "came_back",
        resolve_output_dir(spark, out_dir, "mail-return"),
    )


def _build_vote_history(season: Season) -> DataFrame:
    """Build per-voter history features: an early-vote flag per turnout table and the best status in the prior ledger."""
    is_early_vote = voted_early(season.codes)
    prior_ballots = season.table("prior_ballots").filter(is_live(season.codes))
    history_sources = [
        season.table("baseline_turnout").select(
            "voter_id", is_early_vote.alias("baseline")
        ),
        season.table("extra_turnout").select("voter_id", is_early_vote.alias("extra")),
        prior_ballots.select("voter_id", status_priority(season.codes).alias("prior")),
    ]
    return (
        union_tables(history_sources)
        .groupBy("voter_id")
        .agg(
            F.max("baseline").alias("baseline"),
            F.max("extra").alias("extra"),
            F.min("prior").alias("prior"),
        )
    )


def _train_and_score(
    examples: DataFrame, features: Sequence[str], label: str, out_dir: str
) -> DataFrame:
    """Fit a model on the training split, save it as `model`, then reload it and write `scores` for all examples."""
    categorical_features = [
        F.expr(f"coalesce(CAST({name} AS STRING), 'missing') AS {name}")
        for name in features
    ]
    prepared_examples = examples.select(
        "voter_id", is_holdout().alias("holdout"), label, *categorical_features
    )
    stored_examples = write_table(prepared_examples, out_dir, "examples")
    write_and_swap(
        examples.sparkSession,
        out_dir,
        "model",
        _fit(stored_examples.filter("NOT holdout"), features, label).save,
    )
    predictions = PipelineModel.load(f"{out_dir}/model").transform(stored_examples)
    probability = vector_to_array("probability")[1].alias("probability")
    scores = write_table(
        predictions.select("voter_id", "holdout", label, probability), out_dir, "scores"
    )
    report_metrics(evaluate_classifier(scores, label), out_dir, label)
    return scores


def _fit(
    training_examples: DataFrame, features: Sequence[str], label: str
) -> PipelineModel:
    """Fit a logistic regression. All features are categorical, so it trains on count-weighted combinations, not voters."""
    weighted_examples = training_examples.groupBy(
        *features, F.col(label).cast("double").alias("label")
    ).count()
    # A pseudocount of 0.5 per class keeps the fit finite when the training data is empty or has only one class.
    pseudocounts = build_key_spine(
        training_examples.sparkSession, "label", [0.0, 1.0]
    ).withColumn("count", F.lit(0.5))
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=_NUM_HASHED_FEATURES
    )
    regression = LogisticRegression(
        family="binomial", weightCol="count", regParam=1e-3, tol=1e-4
    )
    return Pipeline(stages=[hasher, regression]).fit(
        union_tables([weighted_examples, pseudocounts])
    )

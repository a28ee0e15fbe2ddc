"""Test model accuracy on holdout data and check that holdout data does not leak into training."""

import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from earlytally import Season
from earlytally.plans.models.forecast import final_turnout_forecast
from earlytally.plans.models.propensity import early_vote_propensity, mail_return_model
from earlytally.plans.models.scores import support_score_imputation
from earlytally.plans.models.segments import precinct_segments
from earlytally.plans.statements import load_statement
from earlytally.sources.readers import folder_sources
from tests.support import data_folder, collect_sorted_rows, write_tables

SHARE_COLUMNS = ["dem_share", "turnout_rate", "mail_rate"]

# Maps each model to its prediction column and the SQL statement that produces its other columns.
KNOWN_COLUMNS = {
    early_vote_propensity: ("probability", "early_vote_labels"),
    mail_return_model: ("probability", "mail_return_labels"),
    support_score_imputation: ("predicted_score", "known_scores"),
    final_turnout_forecast: ("forecast", "returns_so_far_and_final"),
    precinct_segments: ("segment", "precinct_shares"),
}
RANGE_CHECKS = {
    "probability": "probability BETWEEN 0 AND 1",
    "predicted_score": "predicted_score BETWEEN 0 AND 100",
    "forecast": "forecast BETWEEN so_far AND 1e9",
    "segment": "segment BETWEEN 0 AND 4",
}


@pytest.fixture(scope="module")
def large():
    return data_folder("sf0.1")


def read_quality_metrics(folder) -> dict:
    return json.loads(
        "".join(part.read_text() for part in (folder / "quality").glob("part-*"))
    )


@pytest.mark.parametrize(
    ("model", "label", "least_area", "most_bias"),
    [
        (early_vote_propensity, "voted", 0.74, 0.01),
        (mail_return_model, "came_back", 0.62, 0.03),
    ],
)
def test_classifier_auc_and_bias_on_holdout(
    spark, large, tmp_path, model, label, least_area, most_bias
):
    holdout = model(spark, large, tmp_path).where("holdout").toPandas()
    positives = holdout[label].sum()
    negatives = (~holdout[label]).sum()
    auc = (
        holdout.probability.rank()[holdout[label]].sum()
        - positives * (positives + 1) / 2
    ) / (positives * negatives)
    assert auc >= least_area
    assert abs(holdout.probability.mean() - holdout[label].mean()) <= most_bias
    assert read_quality_metrics(tmp_path)["roc_area"] == pytest.approx(auc, abs=1e-3)


def test_score_imputation_rmse_and_bias_on_holdout(spark, large, tmp_path):
    scores = support_score_imputation(spark, large, tmp_path).toPandas()
    holdout = scores[scores.holdout]
    training = scores[~scores.holdout]
    errors = holdout.predicted_score - holdout.known_score
    rmse = np.sqrt((errors**2).mean())
    assert rmse <= 0.6 * np.sqrt(
        ((training.known_score.mean() - holdout.known_score) ** 2).mean()
    )
    assert abs(errors.mean()) <= 0.5
    assert read_quality_metrics(tmp_path)["root_mean_squared_error"] == pytest.approx(
        rmse
    )


@pytest.mark.parametrize(
    ("model", "table", "column"),
    [
        (early_vote_propensity, "ballots", "receipt_ts"),
        (mail_return_model, "ballots", "receipt_ts"),
        (support_score_imputation, "voters", "support_score"),
    ],
)
def test_holdout_labels_do_not_leak_into_predictions(
    spark, dirty, model, table, column
):
    masked_df = (
        Season(spark, dirty)
        .table(table)
        .withColumn(column, F.when(F.col("voter_id") % 5 != 0, F.col(column)))
    )
    masked_season = Season(
        spark, {**folder_sources(dirty), table: masked_df}, election="fall"
    )
    predictions = [
        dict(
            collect_sorted_rows(model(spark, data), "voter_id", KNOWN_COLUMNS[model][0])
        )
        for data in (dirty, masked_season)
    ]
    assert predictions[0] == pytest.approx(predictions[1], abs=1e-6)


def test_forecast_is_within_tolerance_and_ignores_later_loads(spark, sample):
    forecasts_df = final_turnout_forecast(spark, sample)
    rows = forecasts_df.collect()
    assert sum(abs(row.forecast - row.actual) for row in rows) <= 0.08 * sum(
        row.actual for row in rows
    )
    as_of_ballots_df = (
        Season(spark, sample).table("ballots").where("loaded_ts < '2026-10-21'")
    )
    as_of_forecasts_df = final_turnout_forecast(
        spark, {**folder_sources(sample), "ballots": as_of_ballots_df}
    )
    assert collect_sorted_rows(
        as_of_forecasts_df, "district", "forecast"
    ) == collect_sorted_rows(forecasts_df, "district", "forecast")


def test_forecast_handles_missing_prior_cycle(spark, sample):
    forecasts = final_turnout_forecast(
        spark, Season(spark, sample, "2026 Spring Special")
    ).collect()
    assert forecasts and all(row.forecast == row.actual for row in forecasts)


def test_segments_have_low_within_cluster_variance_and_centers_are_stored(
    spark, sample, tmp_path
):
    precincts = precinct_segments(spark, sample, tmp_path).toPandas()
    points = precincts[SHARE_COLUMNS].to_numpy()
    centers = precincts.groupby("segment")[SHARE_COLUMNS].mean().to_numpy()
    squared_distances = ((points[:, None] - centers) ** 2).sum(axis=2)
    assert len(centers) == 5
    assert (squared_distances.argmin(axis=1) == precincts.segment).mean() >= 0.97
    within_cluster_sse = squared_distances[
        np.arange(len(points)), precincts.segment
    ].sum()
    assert within_cluster_sse <= 0.3 * ((points - points.mean(axis=0)) ** 2).sum()
    stored_centers = (
        spark.read.parquet(str(tmp_path / "segment_centers"))
        .orderBy("segment")
        .select(*SHARE_COLUMNS)
        .collect()
    )
    assert np.allclose(stored_centers, centers)


def test_fewer_precincts_than_segments(spark, tmp_path):
    voters = [
        (voter_id, voter_id, "Alder", f"precinct {voter_id % 2}")
        for voter_id in range(20)
    ]
    assert collect_sorted_rows(
        precinct_segments(spark, write_tables(tmp_path, voters=voters)), "segment"
    ) == [(0,), (0,)]

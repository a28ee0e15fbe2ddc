"""Hold out 20% of voters from training and report model metrics on that set."""

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earlytally.sinks.outputs import write_report

log = logging.getLogger(__name__)

_PROBABILITY_BINS = 10_000


def is_holdout() -> Column:
    """Flag holdout voters by id alone, so the split is deterministic across runs."""
    return F.col("voter_id") % 5 == 0


def evaluate_classifier(predictions: DataFrame, label: str) -> DataFrame:
    """Compute the row count, positive rate, mean predicted probability and ROC AUC on the holdout set.

    Probabilities are finely binned, so the window runs over bins rather than individual voters.
    """
    bins = (
        predictions.filter("holdout")
        .groupBy(F.floor(F.col("probability") * _PROBABILITY_BINS).alias("step"))
        .agg(
            F.count_if(label).alias("hits"),
            F.count_if(~F.col(label)).alias("misses"),
            F.sum("probability").alias("expected"),
        )
        .withColumn("misses_so_far", F.sum("misses").over(Window.orderBy("step")))
    )
    return bins.selectExpr(
        "coalesce(sum(hits + misses), 0) AS holdout_rows",
        "sum(hits) / sum(hits + misses) AS true_share",
        "sum(expected) / sum(hits + misses) AS mean_probability",
        "try_divide(sum(hits * (misses_so_far - misses / 2)), CAST(sum(hits) AS DOUBLE) * sum(misses)) AS roc_area",
    )


def report_metrics(metrics: DataFrame, out_dir: str, model_name: str) -> None:
    """Write the single-row `metrics` as the `quality` report alongside the model, and log them."""
    log.info(
        "%s: %s", model_name, write_report(metrics, out_dir, "quality").first().asDict()
    )

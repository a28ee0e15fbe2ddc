"""Cluster precincts by party lean, early turnout and vote-by-mail rate."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earlytally.plans.season import Data, Season
from earlytally.sinks.outputs import write_table
from earlytally.workspace import materialize, resolve_output_dir

_SHARE_CONDITIONS = {
    "dem_share": "lean = 'Dem'",
    "turnout_rate": "voted",
    "mail_rate": "method = 'Mail'",
}


def precinct_segments(
    spark: SparkSession,
    data: Data,
    out_dir: str | None = None,
    segments: int = 5,
    min_voters: int = 10,
) -> DataFrame:
    """Cluster precincts with k-means and write the centroids to the `segment_centers` table.

    All three features are shares of a precinct's voters, so they need no scaling. Precincts are weighted equally; those
    with fewer than `min_voters` voters are excluded because their shares are too noisy.
    """
    precinct_keys = ["county_name", "precinct_name"]
    shares = [
        F.expr(f"count_if({condition}) / count(*) AS {name}")
        for name, condition in _SHARE_CONDITIONS.items()
    ]
    electorate = (
        Season.of(spark, data)
        .electorate(*precinct_keys, "lean")
        .dropna(subset=precinct_keys)
    )
    precinct_stats = electorate.groupBy(*precinct_keys).agg(
        F.count("*").alias("registered"), *shares
    )
    precincts = materialize(precinct_stats.filter(F.col("registered") >= min_voters))
    features_df = precincts.withColumn(
        "features", array_to_vector(F.array(*_SHARE_CONDITIONS))
    )
    # Spark's k-means fails unless there are at least two distinct feature vectors.
    if features_df.agg(
        F.min(F.struct(*_SHARE_CONDITIONS)) != F.max(F.struct(*_SHARE_CONDITIONS))
    ).first()[0]:
        clustered_df = (
            KMeans(k=segments, predictionCol="segment", maxIter=100, seed=1)
            .fit(features_df)
            .transform(features_df)
        )
    else:
        clustered_df = features_df.withColumn("segment", F.lit(0))

    means = [F.avg(name).alias(name) for name in _SHARE_CONDITIONS]
    centroids = clustered_df.groupBy("segment").agg(
        F.count("*").alias("precincts"), *means
    )
    write_table(
        centroids, resolve_output_dir(spark, out_dir, "segments"), "segment_centers"
    )
    return clustered_df.drop("features")

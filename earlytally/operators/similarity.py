"""Fuzzy name matching by edit distance, without a cross join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earlytally.functions.text import normalize_text


def fuzzy_match_names(
    names: DataFrame, known_names: DataFrame, column: str, max_distance: int
) -> DataFrame:
    """Return the closest `suggestion` and its `distance` for each name within `max_distance` edits of a known name.

    Case and surrounding spaces are ignored, and ties break by name ascending. Each known name is split into
    `max_distance + 1` segments, so at least one is unedited and shifted by at most `max_distance` characters. An
    equi-join on the segments therefore finds every match (Li, Deng, Wang and Feng, "Pass-Join", 2011).
    """
    num_segments = max_distance + 1
    offsets = F.explode(F.sequence(F.lit(-max_distance), F.lit(max_distance)))

    def explode_segments(df: DataFrame, text_col: str) -> DataFrame:
        start = f"size * piece DIV {num_segments}"
        end = f"size * (piece + 1) DIV {num_segments}"
        return (
            df.withColumn("piece", F.explode(F.lit(list(range(num_segments)))))
            .filter(f"{start} + shift >= 0")
            .withColumn(
                "content",
                F.expr(f"substring({text_col}, {start} + shift + 1, {end} - {start})"),
            )
            .drop("shift")
        )

    candidates = (
        known_names.select(
            F.col(column).alias("suggestion"),
            normalize_text(column).alias("known_text"),
        )
        .dropna()
        .distinct()
    )
    segment_index = explode_segments(
        candidates.withColumns({"size": F.length("known_text"), "shift": F.lit(0)}),
        "known_text",
    )
    queries = (
        names.select(column, normalize_text(column).alias("text"))
        .withColumn("growth", offsets)
        .withColumn("shift", offsets)
    )
    probes = explode_segments(
        queries.withColumn("size", F.length("text") + F.col("growth")), "text"
    )
    return (
        probes.join(segment_index, ["size", "piece", "content"])
        .withColumn("distance", F.levenshtein("text", "known_text", max_distance))
        .filter("distance >= 0")
        .groupBy(column)
        .agg(F.min(F.struct("distance", "suggestion")).alias("nearest"))
        .select(column, "nearest.suggestion", "nearest.distance")
    )

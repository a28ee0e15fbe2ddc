"""Point-in-time backfill of the headline metrics, as they would have been published each morning."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from earlytally.config import LEANS
from earlytally.functions.ballots import is_live, is_outstanding
from earlytally.functions.dates import clamp_date, load_date
from earlytally.functions.voters import party_lean
from earlytally.operators.best_ballot import ballot_rank, tie_breakers, unpack_ballot
from earlytally.operators.counting import (
    conditional_counts,
    fill_gaps,
    build_key_spine,
    running_totals,
    to_signed_deltas,
    union_tables,
    sum_measures,
)
from earlytally.plans.season import Data, Season
from earlytally.session import get_shuffle_partitions
from earlytally.sinks.outputs import read_table, replace_partitions
from earlytally.workspace import resolve_output_dir

# Maps each daily metric to the predicate that selects the enriched ballots it counts.
_HEADLINE_CONDITIONS = {
    "voted": "returned",
    "outstanding": "outstanding",
    "in_person": "method = 'InPerson'",
    "mail": "method = 'Mail'",
}


def morning_backfill(
    spark: SparkSession,
    data: Data,
    out_dir: str | None = None,
    mornings: Sequence[date] | None = None,
) -> DataFrame:
    """Backfill the `mornings` table with headline metrics computed from the ledger as of each morning.

    Only the partitions for `mornings` are overwritten; the default is every day from the start of early voting to the
    day after the election. The ledger is scanned once: each new best ballot is added on its load date, and the ballot
    it supersedes is retracted.
    """
    season = Season.of(spark, data, "voters", "locality_map", "election_cycles")
    first = season.cycle.cycle_start
    last = season.cycle.election_day + timedelta(days=1)
    lean_deltas = _aggregate_deltas_by_lean(
        season, _compute_daily_deltas(season, first, last)
    )
    delta_exprs = [
        f"IF({condition}, weight, 0) AS {name}"
        for name, condition in _HEADLINE_CONDITIONS.items()
    ]
    lean_spine = build_key_spine(spark, "lean", LEANS).withColumn(
        "morning", F.lit(first)
    )
    grouped_deltas = union_tables(
        [lean_deltas.selectExpr("morning", "lean", *delta_exprs), lean_spine]
    ).groupBy("lean", "morning")
    daily_deltas = fill_gaps(
        grouped_deltas.agg(*sum_measures(_HEADLINE_CONDITIONS)),
        ["lean"],
        "morning",
        first,
        last,
    )
    history = running_totals(
        daily_deltas, "morning", {name: name for name in _HEADLINE_CONDITIONS}, ["lean"]
    )
    if mornings is not None:
        history = history.filter(F.col("morning").isin(*mornings))
    partitioned_history = history.select(
        "morning", "lean", *_HEADLINE_CONDITIONS
    ).repartition(get_shuffle_partitions(spark), "morning")
    out_dir = resolve_output_dir(spark, out_dir, "history")
    replace_partitions(partitioned_history, out_dir, "mornings", "morning")
    return read_table(out_dir, "mornings", like=partitioned_history)


def _compute_daily_deltas(season: Season, first: date, last: date) -> DataFrame:
    """Return best-ballot changes per voter and `morning`: `sign` is 1 for the new ballot, -1 for the superseded one."""
    detail_columns = tie_breakers(["locality_name"])
    preceding_window = (
        Window.partitionBy("voter_id")
        .orderBy("morning")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Pre-aggregate so the window sees at most one row per voter and morning, however many rows a voter has.
    daily_best = (
        season.ledger()
        .filter(is_live(season.codes) & (load_date() <= last))
        .groupBy("voter_id", clamp_date(load_date(), first).alias("morning"))
        .agg(F.min(ballot_rank(detail_columns, season.codes)).alias("arrived"))
        .withColumn("replaced", F.min("arrived").over(preceding_window))
        .withColumn("best", F.least("arrived", "replaced"))
    )
    deltas = to_signed_deltas(daily_best, "best", "replaced", ["voter_id", "morning"])
    return unpack_ballot(
        deltas, "best", ["voter_id", "morning", "sign"], detail_columns, season.codes
    )


def _aggregate_deltas_by_lean(season: Season, deltas: DataFrame) -> DataFrame:
    """Return the net change in enriched ballots as `weight`, grouped by morning, ballot state and `lean`.

    A voter can have a delta every morning, so voter records are pre-aggregated to avoid join fan-out.
    """
    lean_count_exprs = conditional_counts({lean: f"lean = '{lean}'" for lean in LEANS})
    voter_lean_counts = (
        season.table("voters")
        .withColumn("lean", party_lean(season.codes))
        .groupBy("voter_id")
        .agg(*lean_count_exprs)
    )
    group_keys = ["morning", "method", "returned", "outstanding"]
    return (
        deltas.join(voter_lean_counts, "voter_id", "left")
        .fillna({"Dem": 0, "Rep": 0, "Unknown": 1})
        .join(season.table("locality_map"), "locality_name", "left")
        .withColumn("outstanding", is_outstanding(season.codes))
        .groupBy(*group_keys)
        .agg(*(F.expr(f"sum(sign * {lean}) AS {lean}") for lean in LEANS))
        .unpivot(group_keys, list(LEANS), "lean", "weight")
    )

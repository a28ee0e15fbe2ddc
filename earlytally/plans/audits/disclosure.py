"""Disclosure control: check whether the district report's suppressed cells can be derived from published totals."""

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from earlytally.config import SETTINGS, ReportSettings
from earlytally.functions.text import map_labels
from earlytally.operators import geography
from earlytally.operators.counting import union_tables
from earlytally.operators.joins import join_null_safe
from earlytally.operators.suppression import TableCell, find_complementary_suppressions
from earlytally.plans.season import Data, Season
from earlytally.workspace import materialize

_LEVEL_KEYS = {
    "state": (),
    "district": ("CD",),
    "county": ("CountyName",),
    "district_county": geography.CELL_KEYS,
    "precinct": geography.PRECINCT_KEYS,
}
_FIGURE_KEYS = ("level", "CD", "CountyName", "PrecinctName")
# Graph nodes for the two sums that give the state total. Cells with a null county or district link to them directly.
_ALL_COUNTIES = "all counties"
_ALL_DISTRICTS = "all districts"
# Suppressing a cell also suppresses a precinct row; a total is only one value, but is more useful to readers.
_SUPPRESSION_COSTS = {"district_county": 2, "county": 5, "district": 9, "state": 100}


def suppression_leak_audit(
    spark: SparkSession, data: Data, settings: ReportSettings = SETTINGS
) -> DataFrame:
    """List the suppressed district-county cells and the round of differencing that exposes each.

    If a published total has only one unknown cell, subtracting the others reveals it, which may in turn leave another
    total with only one unknown cell. `exposed_round` is null for cells that are never exposed this way.
    """
    cells = geography.roll_up(
        Season.of(spark, data).ballot_counts(), geography.CELL_KEYS
    )
    suppressed = (
        cells.filter(_is_suppressed(settings))
        .select(
            *geography.CELL_KEYS,
            geography.returned_or_outstanding_count().alias("ballots"),
        )
        .withColumn("exposed_round", F.lit(None).cast("int"))
    )

    def is_only_unknown(key: str) -> Column:
        return F.isnotnull(key) & (
            F.count_if(F.isnull("exposed_round")).over(Window.partitionBy(key)) == 1
        )

    is_exposed = is_only_unknown("CD") | is_only_unknown("CountyName")
    for iteration in count(1):
        suppressed = materialize(
            suppressed.withColumn(
                "exposed_round",
                F.coalesce("exposed_round", F.when(is_exposed, iteration)),
            )
        )
        if suppressed.filter(F.col("exposed_round") == iteration).isEmpty():
            return suppressed


def complementary_suppression(
    spark: SparkSession, data: Data, settings: ReportSettings = SETTINGS
) -> DataFrame:
    """Return every count in the geographic reports, marking those to suppress so no primary cell can be derived.

    `suppression` is 'primary' for cells the district report omits, 'complementary' for values suppressed to protect
    them, and null for publishable values. An attacker is assumed to know which precinct rows have at least one ballot
    and which suppressed cells are below the threshold. Every primary cell then has at least two values consistent with
    the published data. The set is minimal: publishing any complementary cell or total breaks this guarantee.

    A suppressed cell is the sum of its precinct rows, so one of them is also suppressed: the smallest whose count could
    be lower. Precinct rows stay distributed. Only cells and totals, as many as the district document contains, are
    collected to the driver for selection.
    """
    report_counts = materialize(
        geography.aggregate_by_level(Season.of(spark, data).precincts(), _LEVEL_KEYS)
        .withColumn("ballots", geography.returned_or_outstanding_count())
        .withColumn(
            "hidden", (F.col("level") == "district_county") & _is_suppressed(settings)
        )
        .filter("level != 'county' OR CountyName IS NOT NULL")
        .filter("level != 'district' OR CD IS NOT NULL")
        .filter("level != 'district_county' OR ballots > 0")
        .select(*_FIGURE_KEYS, "ballots", "hidden")
    )
    cell_stats = (
        report_counts.filter("level = 'precinct' AND ballots > 0")
        .groupBy(*geography.CELL_KEYS)
        .agg(
            F.lit("district_county").alias("level"),
            F.count("*").alias("least"),
            F.min(F.struct(F.col("ballots") == 1, "ballots", "PrecinctName"))[
                "PrecinctName"
            ].alias("companion"),
        )
    )
    cells_and_totals = join_null_safe(
        report_counts.filter("level != 'precinct'"),
        cell_stats,
        _FIGURE_KEYS[:3],
        "left",
    )
    edges = cells_and_totals.select(
        *_FIGURE_KEYS[:3], "companion", _to_figure_struct(settings).alias("figure")
    )
    edge_rows = edges.orderBy(*_FIGURE_KEYS[:3]).collect()
    selected_indices = find_complementary_suppressions(
        [TableCell(*edge.figure) for edge in edge_rows]
    )
    suppressed = spark.createDataFrame(
        [
            edge
            for index, edge in enumerate(edge_rows)
            if index in selected_indices or edge.figure.primary
        ],
        edges.schema,
    )

    suppressed_precincts = suppressed.filter("level = 'district_county'").selectExpr(
        "'precinct' AS level", *geography.CELL_KEYS, "companion AS PrecinctName"
    )
    suppressions = union_tables(
        [suppressed_precincts, suppressed.select(*_FIGURE_KEYS[:3])]
    ).withColumn("further", F.lit("complementary"))
    labeled_counts = join_null_safe(report_counts, suppressions, _FIGURE_KEYS, "left")
    return labeled_counts.selectExpr(
        *_FIGURE_KEYS, "ballots", "IF(hidden, 'primary', further) AS suppression"
    )


def _is_suppressed(settings: ReportSettings) -> Column:
    return (
        geography.returned_or_outstanding_count() > 0
    ) & ~geography.is_published_cell(settings.min_ballots)


def _to_figure_struct(settings: ReportSettings) -> Column:
    """Encode a cell or total as a `TableCell` struct: an edge in the state -> county -> district -> state flow."""
    level = F.col("level")
    ballots = F.col("ballots")
    is_primary = F.col("hidden")
    county = F.coalesce(F.concat(F.lit("county "), "CountyName"), F.lit(_ALL_COUNTIES))
    district = F.coalesce(F.concat(F.lit("district "), "CD"), F.lit(_ALL_DISTRICTS))
    source = (
        F.when(level == "county", _ALL_COUNTIES)
        .when(level == "district_county", county)
        .otherwise(district)
    )
    target = (
        F.when(level == "district", _ALL_DISTRICTS)
        .when(level == "district_county", district)
        .otherwise(county)
    )

    can_decrease = (level != "district_county") | (ballots > F.col("least")) & (
        is_primary | (ballots > settings.min_ballots)
    )
    # A cell just below the threshold with only one-ballot rows cannot decrease, so its only protection is being
    # indistinguishable from a larger, complementary cell.
    at_upper_bound = (
        is_primary
        & F.isnotnull("CD")
        & F.isnotnull("CountyName")
        & (ballots == settings.min_ballots - 1)
    )
    cost = map_labels("level", _SUPPRESSION_COSTS) + ballots / (ballots + 1_000)
    fields = (
        source,
        target,
        ~(at_upper_bound & can_decrease),
        can_decrease,
        cost,
        is_primary,
    )
    return F.struct(
        *(field.alias(name) for name, field in zip(TableCell._fields, fields))
    )

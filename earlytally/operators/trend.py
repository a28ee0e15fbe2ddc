"""Daily and cumulative time series of ballot returns."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earlytally.functions.dates import clamp_date, receipt_date, weekday_name
from earlytally.operators.counting import indicator_exprs, running_totals, sum_measures

# Published daily measures and their conditions on returned ballots.
DAILY_MEASURES = {
    "TotalReturned": "true",
    "InPersonTotal": "method = 'InPerson'",
    "InPersonDem": "method = 'InPerson' AND lean = 'Dem'",
    "InPersonRep": "method = 'InPerson' AND lean = 'Rep'",
    "InPersonUnknown": "method = 'InPerson' AND lean = 'Unknown'",
    "MailTotal": "method = 'Mail'",
    "MailDem": "method = 'Mail' AND lean = 'Dem'",
    "MailRep": "method = 'Mail' AND lean = 'Rep'",
    "MailUnknown": "method = 'Mail' AND lean = 'Unknown'",
}
# Cumulative columns are published with the three totals first.
_CUMULATIVE_MEASURES = sorted(DAILY_MEASURES, key=lambda name: "Total" not in name)


def series_day(
    received_date: Column, cycle_start: Column | date, as_of: date
) -> Column:
    """Map a receipt date to its reporting day, or null if it is on or after `as_of`.

    The `as_of` day is excluded because its data is incomplete. Returns from before early voting opened are clamped
    to `cycle_start`, so that a few outliers do not stretch the series over months.
    """
    return F.when(received_date < as_of, clamp_date(received_date, cycle_start))


def return_counts(ballots: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select each returned ballot's `received` date and a 0/1 indicator for every daily measure."""
    returns = ballots.filter("returned").withColumn("received", receipt_date())
    return returns.selectExpr(*keep, "received", *indicator_exprs(DAILY_MEASURES))


def daily_series(
    counts: DataFrame,
    cycle_start: Column | date,
    as_of: date,
    within: Sequence[str] = (),
) -> DataFrame:
    """Compute date-ordered daily and cumulative returns from raw or summed `return_counts`, omitting empty days."""
    with_day = counts.withColumn(
        "day", series_day(F.col("received"), cycle_start, as_of)
    ).filter("day IS NOT NULL")
    daily_totals = with_day.groupBy(*within, "day").agg(*sum_measures(DAILY_MEASURES))
    cumulative_cols = {f"Cum{name}": name for name in _CUMULATIVE_MEASURES}
    series = running_totals(daily_totals, "day", cumulative_cols, within).withColumn(
        "DayOfWeek", weekday_name("day")
    )
    return series.orderBy(*within, "day").selectExpr(
        *within,
        "CAST(day AS STRING) AS ReturnDate",
        "DayOfWeek",
        *DAILY_MEASURES,
        *cumulative_cols,
    )

"""Date expressions. Timestamps are local (TIMESTAMP_NTZ), so the session time zone never shifts a date."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def receipt_date(timestamp_col: str = "receipt_ts") -> Column:
    return F.to_date(timestamp_col)


def load_date() -> Column:
    return F.to_date("loaded_ts")


def local_time(timestamp: str | None) -> Column:
    """Return a TIMESTAMP_NTZ literal suitable for predicate pushdown."""
    return F.lit(timestamp).cast("timestamp_ntz")


def loaded_since(watermark: str | None) -> Column:
    """Match rows loaded since `watermark`, or all if None. Inclusive, as that morning's load may have been partial."""
    return (
        F.lit(True)
        if watermark is None
        else F.col("loaded_ts") >= local_time(watermark)
    )


def clamp_date(day: Column, min_date: Column | date) -> Column:
    """Clamp `day` to a lower bound of `min_date`. Unlike `greatest`, this preserves nulls."""
    return F.when(day < min_date, min_date).otherwise(day)


def weekday_name(day: Column | str) -> Column:
    return F.date_format(day, "EEEE")

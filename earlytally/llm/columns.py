"""Helpers for passing input columns through an operator without name collisions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class PassthroughColumns:
    """Temporarily alias the columns of `rows` so they cannot collide with an operator's intermediate columns.

    They remain top-level columns, so Spark's column pruning still applies. Columns in `input_cols` keep their names.
    """

    def __init__(self, rows: DataFrame, *input_cols: str):
        self._names = rows.columns
        self.columns = [
            name.lower() if name.lower() in input_cols else f"carried_{i}"
            for i, name in enumerate(self._names)
        ]
        self.rows = rows.toDF(*self.columns)

    def restore(
        self, rows: DataFrame, results: Mapping[str, Column] | None = None
    ) -> DataFrame:
        """Restore the original column names and order, then append `results`, dropping originals of the same name."""
        results = results or {}
        cols = (
            F.col(tmp).alias(name)
            for tmp, name in zip(self.columns, self._names)
            if name.lower() not in results
        )
        return rows.select(
            *cols, *(column.alias(name) for name, column in results.items())
        )


def columns_by_name(*names: str) -> dict[str, Column]:
    return {name: F.col(name) for name in names}

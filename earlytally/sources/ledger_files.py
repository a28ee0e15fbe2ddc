"""Parse incoming ledger files, which contain one CSV record per line.

Spark's CSV reader repairs malformed input where it can and does not report why a line is invalid. Ledger data must be
exact, so this module validates each line strictly and assigns it an outcome.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earlytally.sources.readers import FileSource
from earlytally.sources.schemas import BALLOT_RECORD

LOADED = "loaded"
REJECT_REASONS = ("bad_shape", "bad_id", "bad_time")
OUTCOMES = (LOADED, "header", "blank", *REJECT_REASONS)

# A field either contains no quotes or is quoted, with inner quotes doubled. Each match is anchored to the end of the
# previous one, and possessive quantifiers prevent backtracking, so even very long lines are parsed in a single pass.
_NEXT_FIELD_PATTERN = r'\G("[^"]*+(?:""[^"]*+)*+"|[^",]*+),'
_ID_PATTERN = r"\A[0-9]{1,18}\z"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)


def ledger_file_source(folder: str) -> FileSource:
    """Return a `ledger_lines` source for the files in `folder`. Line IDs are unique only within a single read."""
    columns = {
        "line_id": "monotonically_increasing_id()",
        "file_name": "_metadata.file_name",
        "raw_line": "value",
    }
    return FileSource(folder, "text", columns=columns)


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Add each line's `outcome` and typed record columns, which are null unless it loaded. Supports streaming input."""
    fields = F.regexp_extract_all(
        F.concat("raw_line", F.lit(",")), F.lit(_NEXT_FIELD_PATTERN)
    )
    string_cols = {
        name: _unquote(f"get(fields, {i})") for i, name in enumerate(BALLOT_RECORD)
    }
    typed_cols = {
        name: F.expr(f"IF(outcome = '{LOADED}', TRY_CAST({name} AS {dtype}), NULL)")
        for name, dtype in BALLOT_RECORD.items()
    }
    classified_df = (
        lines_df.withColumn("fields", fields)
        .withColumns(string_cols)
        .withColumn("outcome", _classify_line())
    )
    return classified_df.withColumns(typed_cols).select(
        *lines_df.columns, "outcome", *BALLOT_RECORD
    )


def get_valid_records(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(F.col("outcome") == LOADED).select(
        "file_name", "line_id", *BALLOT_RECORD
    )


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    rejected_df = parsed_df.filter(F.col("outcome").isin(*REJECT_REASONS))
    return rejected_df.selectExpr(
        "file_name", "line_id", "raw_line", "outcome AS reason"
    )


def _classify_line() -> Column:
    """Classify a line by its first failed check, or as `LOADED`. Empty fields are already null and pass validation."""
    line = F.col("raw_line")
    receipt_ts = F.col("receipt_ts")
    return (
        F.when(line == "", "blank")
        .when(line.startswith("voter_id,"), "header")
        .when(
            (F.size("fields") != len(BALLOT_RECORD))
            | (F.array_join("fields", ",") != line),
            "bad_shape",
        )
        .when(~F.col("voter_id").rlike(_ID_PATTERN), "bad_id")
        .when(
            receipt_ts.isNotNull()
            & (
                ~receipt_ts.rlike(_TIMESTAMP_PATTERN)
                | receipt_ts.try_cast("timestamp_ntz").isNull()
            ),
            "bad_time",
        )
        .otherwise(LOADED)
    )


def _unquote(field: str) -> Column:
    unquoted = f"""replace(substring({field}, 2, length({field}) - 2), '""', '"')"""
    return F.expr(f"""nullif(IF(startswith({field}, '"'), {unquoted}, {field}), '')""")

"""Schema definitions and validation for the input tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from earlytally.errors import SchemaError

BALLOT_RECORD = {
    "voter_id": "bigint",
    "election_name": "string",
    "ballot_status": "string",
    "receipt_ts": "timestamp_ntz",
    "ongoing": "string",
    "locality_name": "string",
    "precinct_name": "string",
    "district_code": "string",
}

VOTER_RECORD = {
    "voter_id": "bigint",
    "voter_file_id": "bigint",
    "county_name": "string",
    "precinct_name": "string",
    "likely_party": "string",
    "support_score": "double",
    "district_code": "string",
    "race_name": "string",
}

SCHEMAS = {
    "ballots": {**BALLOT_RECORD, "loaded_ts": "timestamp_ntz"},
    "voters": VOTER_RECORD,
    "locality_map": {"locality_name": "string", "county_name": "string"},
    "baseline_turnout": {
        "voter_id": "bigint",
        "district_code": "string",
        "early_flag": "string",
    },
    "extra_turnout": {"voter_id": "bigint", "early_flag": "string"},
    "prior_ballots": {
        "voter_id": "bigint",
        "ballot_status": "string",
        "receipt_ts": "timestamp_ntz",
        "district_code": "string",
    },
    "election_cycles": {
        "election_name": "string",
        "election_day": "date",
        "cycle_start": "date",
        "label": "string",
        "current_key": "string",
        "baseline_key": "string",
        "baseline_label": "string",
        "extra_key": "string",
        "extra_label": "string",
        "sameday_key": "string",
        "sameday_label": "string",
        "prior_election_day": "date",
    },
    "ledger_lines": {"line_id": "bigint", "file_name": "string", "raw_line": "string"},
    "voter_updates": {
        "change_id": "bigint",
        "changed_ts": "timestamp_ntz",
        "change_type": "string",
        **VOTER_RECORD,
    },
}
# A ledger may omit load timestamps. Reports do not need them; only load-related jobs do.
_OPTIONAL_COLUMNS = {("ballots", "loaded_ts")}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format `columns` as a DDL schema string for Spark's readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())


def enforce_schema(df: DataFrame, table: str) -> DataFrame:
    """Select the declared columns of `table`, or raise SchemaError listing every missing or mistyped column.

    Columns are never cast, because a silent cast would hide schema drift and produce incorrect counts.
    """
    actual_types = dict(df.dtypes)
    expected_types = {
        name: dtype
        for name, dtype in SCHEMAS[table].items()
        if name in actual_types or (table, name) not in _OPTIONAL_COLUMNS
    }
    errors = [
        f"{table}.{name} is {actual_types.get(name, 'missing')}, expected {dtype}"
        for name, dtype in expected_types.items()
        if actual_types.get(name) != dtype
    ]
    if errors:
        raise SchemaError("; ".join(errors))
    return df.selectExpr(*expected_types)

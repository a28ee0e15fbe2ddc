import pytest

from earlytally.session import build_session
from tests.made_up import CYCLES, EXAMPLE_TABLES, generate_dirty_tables
from tests.support import data_folder, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "2g",
            "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={tmp_dir / 'derby.log'}",
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            # Use a zone with a large UTC offset and DST to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample():
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def worked(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("worked"), **EXAMPLE_TABLES)


@pytest.fixture(scope="session")
def dirty(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("dirty"), **generate_dirty_tables(seed=1)
    )


@pytest.fixture(scope="session")
def bare(tmp_path_factory):
    """Minimal dataset with election settings and a single void ledger row; all other tables are empty."""
    void_row = (
        1,
        "fall",
        "Deleted",
        None,
        None,
        None,
        None,
        None,
        "2026-10-01 05:00:00",
    )
    return write_tables(
        tmp_path_factory.mktemp("bare"), ballots=[void_row], election_cycles=CYCLES
    )

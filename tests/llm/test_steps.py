from pathlib import Path
from urllib.parse import urlsplit

from earlytally.llm.steps import CheckpointStore
from earlytally.workspace import get_checkpoint_dir


def test_writes_to_checkpoint_dir_and_keeps_only_final_results(spark):
    with CheckpointStore(spark, "test") as checkpoints:
        intermediate_df = checkpoints.store(spark.range(10))
        result_df = checkpoints.keep(intermediate_df.filter("id < 3"))
        paths = [
            Path(urlsplit(df.inputFiles()[0]).path)
            for df in (intermediate_df, result_df)
        ]
    assert all(
        path.is_relative_to(urlsplit(get_checkpoint_dir(spark)).path) for path in paths
    )
    assert [path.exists() for path in paths] == [False, True] and result_df.count() == 3

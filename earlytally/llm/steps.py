"""Checkpoint intermediate DataFrames to shared storage to truncate lineage and survive executor loss."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from earlytally.workspace import Store, resolve_output_dir

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_CORPUS_BYTES_PER_NARROW_FILE = 128 * 2**20


class CheckpointStore:
    """Checkpoints for one operator call. Exiting the `with` block deletes all except those written with `keep`."""

    def __init__(self, spark: SparkSession, operator_name: str):
        self._spark = spark
        self._folder = resolve_output_dir(spark, None, operator_name)
        self._stored = 0

    def __enter__(self) -> CheckpointStore:
        return self

    def __exit__(self, *_: object) -> None:
        scratch_path = self._spark._jvm.org.apache.hadoop.fs.Path(
            f"{self._folder}/scratch"
        )
        scratch_path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(
            scratch_path, True
        )

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize `df` as a temporary checkpoint, valid only within the `with` block."""
        return self._write(df, "scratch")

    def narrow_store(self, corpus_bytes: int) -> Store:
        """Return a `store` function for tables much smaller than the corpus, such as ids and keys.

        Writing one file per shuffle partition would create tiny files, so the file count scales with `corpus_bytes`.
        """
        num_files = max(
            self._spark.sparkContext.defaultParallelism,
            corpus_bytes // _CORPUS_BYTES_PER_NARROW_FILE,
        )
        return lambda df: self.store(df.repartition(num_files))

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize `df` as a checkpoint that outlives the `with` block, so the operator's result can read it."""
        return self._write(df, "result")

    def _write(self, df: DataFrame, subdir: str) -> DataFrame:
        self._stored += 1
        path = f"{self._folder}/{subdir}/{self._stored}"
        previous_setting = self._spark.conf.get(_SHUFFLE_CLEANUP_CONF)
        # Shuffle files are not needed once the checkpoint is written, but would otherwise remain until the next GC.
        self._spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            df.write.parquet(path, compression="zstd")
        finally:
            self._spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
        return self._spark.read.schema(df.schema).parquet(path)

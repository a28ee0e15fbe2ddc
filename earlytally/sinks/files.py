"""Helpers for folders and small files, using Spark's Hadoop FileSystem API."""

import uuid
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_dir(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in `folder`, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [entry.getPath().getName() for entry in fs.listStatus(hadoop_path)]


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file to a temporary path and rename it to `path`, so readers never see a partial write."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    hadoop = spark._jvm.org.apache.hadoop.fs
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.tmp")
    stream = fs.create(temp_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    # A plain rename overwrites the target on the local file system; others need the explicit OVERWRITE option.
    if not fs.rename(temp_path, hadoop_path):
        rename_options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        rename_options[0] = hadoop.Options.Rename.OVERWRITE
        hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf()).rename(
            temp_path, hadoop_path, rename_options
        )


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder to a `target` that does not exist yet."""
    (fs, source_path), (_, target_path) = _get_fs_and_path(
        spark, source
    ), _get_fs_and_path(spark, target)
    if not (fs.mkdirs(target_path.getParent()) and fs.rename(source_path, target_path)):
        raise OSError(f"Cannot move {source} to {target}.")


def reads_from_folder(rows: DataFrame, folder: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(rows.sparkSession, folder)
    if not fs.exists(hadoop_path):
        return False
    folder_uri = urlsplit(f"{fs.makeQualified(hadoop_path).toUri()}/")
    input_uris = map(urlsplit, rows.inputFiles())
    return any(
        uri.netloc == folder_uri.netloc and uri.path.startswith(folder_uri.path)
        for uri in input_uris
    )


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path

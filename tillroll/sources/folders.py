"""Hadoop file system utilities for path lookups, small text files, scratch space and safe overwrites.

Scratch directories are not deleted here; they are cleaned up with the cluster's checkpoint directory.
"""

import re
import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

_CHECKPOINT_DIR = "spark.checkpoint.dir"
_SPARK_OUTPUT_GLOB = "{part-*,_SUCCESS,_temporary,.*.crc}"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    # Looking up the fully qualified class name takes one Py4J call; chained attributes take one per segment.
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def _glob(spark: SparkSession, pattern: str) -> Sequence:
    """Return the sorted glob matches. They stay in the JVM because fetching each one costs a Py4J call."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return fs.globStatus(hadoop_path) or ()


def glob_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the base names of the paths matching a glob pattern, in path order."""
    return [status.getPath().getName() for status in _glob(spark, pattern)]


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths matching a glob pattern."""
    return [status.getPath().toString() for status in _glob(spark, pattern)]


def count_glob_matches(spark: SparkSession, pattern: str) -> int:
    """Count the paths matching a glob pattern."""
    return len(_glob(spark, pattern))


def last_glob_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the last matching path in sort order, or None if nothing matches."""
    matches = _glob(spark, pattern)
    return matches[len(matches) - 1].getPath().toString() if matches else None


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory. Use only on directories that the caller named and wrote in this run."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def read_head(spark: SparkSession, path: str, num_bytes: int) -> bytes:
    """Read the first `num_bytes` of a file, decompressing it if its extension matches a compression codec."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    codec = spark._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
        fs.getConf()
    ).getCodec(hadoop_path)
    stream = (
        codec.createInputStream(fs.open(hadoop_path)) if codec else fs.open(hadoop_path)
    )
    try:
        return bytes(stream.readNBytes(num_bytes))
    finally:
        stream.close()


def publish(spark: SparkSession, staging_path: str, path: str) -> None:
    """Rename a newly written file or directory to its final path, which must not already exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(f"{path} exists already")
    fs.mkdirs(hadoop_path.getParent())
    if not fs.rename(_resolve_hadoop_path(spark, staging_path)[1], hadoop_path):
        raise OSError(f"{staging_path} could not be renamed to {path}")


def write_text_if_absent(spark: SparkSession, path: str, text: str) -> bool:
    """Write a small file via a staging file so it is never seen partially written. Return False if it exists.

    On HDFS, rename is atomic and never overwrites, so only one concurrent writer succeeds.
    On local disks and object stores several may succeed, so writes there must be serialised.
    """
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    _, staging_path = _resolve_hadoop_path(spark, f"{path}.{uuid.uuid4().hex}.draft")
    stream = fs.create(staging_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    return not fs.exists(hadoop_path) and fs.rename(staging_path, hadoop_path)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def _get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that `spark.checkpoint.dir` names.

    Without that setting a local session gets a temporary folder; a cluster is refused, since its
    executors would each see another one.
    """
    checkpoint_dir = (
        spark.conf.get(_CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise ValueError(
                f"set {_CHECKPOINT_DIR} to a folder that all executors can reach"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-"))
        checkpoint_dir = spark.sparkContext.getCheckpointDir()
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path under the cluster's shared checkpoint directory."""
    return f"{_get_checkpoint_dir(spark)}/tillroll/{prefix}-{uuid.uuid4().hex}"


def checkpoint_reliably(df: DataFrame) -> DataFrame:
    """Eagerly write a small DataFrame as a reliable checkpoint in the shared checkpoint directory."""
    sc = df.sparkSession.sparkContext
    checkpoint_dir = _get_checkpoint_dir(df.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return df.checkpoint()


def materialise(df: DataFrame, prefix: str = "step") -> DataFrame:
    """Write a DataFrame to shared scratch space and read it back, to truncate lineage and survive executor loss."""
    scratch_path = new_scratch_path(df.sparkSession, prefix)
    df.write.parquet(scratch_path)
    return df.sparkSession.read.schema(df.schema).parquet(scratch_path)


def get_overwrite_writer(df: DataFrame, output_dir: str) -> DataFrameWriter:
    """Return an overwrite-mode writer. Raises if the path holds anything other than previous Spark output."""
    spark = df.sparkSession
    for status in _glob(spark, output_dir):
        total_count, spark_output_count = (
            count_glob_matches(spark, f"{output_dir}/{pattern}")
            for pattern in ("*", _SPARK_OUTPUT_GLOB)
        )
        if status.isFile() or total_count > spark_output_count:
            raise FileExistsError(
                f"{output_dir} holds something other than an earlier output"
            )
    return df.write.mode("overwrite").option("partitionOverwriteMode", "static")


def write_output(df: DataFrame, output_dir: str) -> DataFrame:
    """Write a DataFrame as Parquet, overwriting any previous output, and read it back."""
    get_overwrite_writer(df, output_dir).parquet(output_dir)
    return df.sparkSession.read.schema(df.schema).parquet(output_dir)

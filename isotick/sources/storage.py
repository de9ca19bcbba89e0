"""Path validation and metadata file I/O for any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession

# File name prefixes that identify the output of a completed or interrupted Spark write.
_OUTPUT_MARKERS = ("_SUCCESS", "_temporary", "part-")


def _resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop file system and fully qualified path for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str, prefix: str = "") -> list[str]:
    file_system, hadoop_path = _resolve_path(spark, folder)
    names = (entry.getPath().getName() for entry in file_system.listStatus(hadoop_path))
    return [name for name in names if name.startswith(prefix)]


def get_size_bytes(spark: SparkSession, folder: str) -> int:
    file_system, hadoop_path = _resolve_path(spark, folder)
    return file_system.getContentSummary(hadoop_path).getLength()


def require_new_output(spark: SparkSession, output: str) -> None:
    """Fail fast if the output directory already exists."""
    if exists(spark, output):
        raise FileExistsError(f"the output folder {output} already exists")


def require_safe_overwrite(spark: SparkSession, output: str, *inputs: str) -> None:
    """Raise if ``output`` contains an input path, or is non-empty with no Spark output markers."""
    output_prefix = _resolve_path(spark, output)[1].toString().rstrip("/") + "/"
    for path in inputs:
        if f"{_resolve_path(spark, path)[1].toString()}/".startswith(output_prefix):
            raise ValueError(f"writing to {output} would replace the input {path}")
    names = list_names(spark, output) if exists(spark, output) else []
    if names and not any(name.startswith(_OUTPUT_MARKERS) for name in names):
        raise FileExistsError(
            f"{output} exists and is not the output of an earlier run"
        )


def read_metadata_file(spark: SparkSession, path: str) -> str:
    """Return the contents of a metadata file written by ``publish_note``."""
    file_system, hadoop_path = _resolve_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_note(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small metadata file by writing a temporary file and renaming it."""
    file_system, hadoop_path = _resolve_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if file_system.exists(hadoop_path) or not file_system.rename(
        temp_path, hadoop_path
    ):
        raise FileExistsError(f"another writer published {path} first")

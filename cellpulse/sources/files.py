"""Directory and marker file helpers for any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a single file."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.isFile(hadoop_path)


def get_scheme(spark: SparkSession, path: str) -> str:
    """Return the file system scheme of `path`, such as `file`, `hdfs` or `s3a`."""
    fs, _ = resolve_path(spark, path)
    return fs.getUri().getScheme()


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted non-hidden names in `directory`, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith("."))


def make_dirs(spark: SparkSession, directory: str) -> None:
    """Create `directory` and its parents if they do not exist."""
    fs, hadoop_path = resolve_path(spark, directory)
    fs.mkdirs(hadoop_path)


def write_marker(
    spark: SparkSession, directory: str, name: str, content: str = ""
) -> None:
    """Atomically create a marker file in `directory` by renaming a temporary file."""
    fs, marker_path = resolve_path(spark, f"{directory}/{name}")
    _, temp_path = resolve_path(spark, f"{directory}/.{name}.part")
    stream = fs.create(temp_path)
    try:
        stream.write(content.encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, marker_path):
        raise OSError(f"could not create {directory}/{name}")


def set_mtimes_in_name_order(spark: SparkSession, directory: str) -> None:
    """Set part file modification times by part number, so a stream reads the files in order."""
    parts = [name for name in list_names(spark, directory) if name.startswith("part-")]
    for index, name in enumerate(
        sorted(parts, key=lambda part: int(part.split("-")[1])), 1
    ):
        fs, hadoop_path = resolve_path(spark, f"{directory}/{name}")
        fs.setTimes(hadoop_path, 1000 * index, -1)

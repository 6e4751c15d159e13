"""Directory inspection helpers for any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def contains_only_part_files(spark: SparkSession, folder: str, extension: str) -> bool:
    """Return whether `folder` is missing or contains only Spark output in the given format."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return True
    _, output_glob = resolve_hadoop_path(
        spark, f"{folder}/{{part-*.{extension},_SUCCESS,_temporary}}"
    )
    return len(file_system.listStatus(hadoop_path)) == len(
        file_system.globStatus(output_glob)
    )


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop `FileSystem` and `Path` for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path

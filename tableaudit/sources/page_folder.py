"""Storage for one HTML page per dataset on any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from tableaudit.operators.frames import create_local_dataframe
from tableaudit.session import map_concurrently
from tableaudit.sources.folders import resolve_hadoop_path

PAGE_FILE = "latest.html"

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"file": "file", "hdfs": "hdfs", "s3": "s3", "s3a": "s3", "gs": "gs"}


def page_path(dataset_name: str) -> str:
    """Return a SQL expression for the relative path of a dataset's page."""
    return f"concat({_subfolder_expr(dataset_name)}, '/{PAGE_FILE}')"


@dataclass(frozen=True)
class PageFolder:
    spark: SparkSession
    folder: str

    def write(self, pages: DataFrame) -> None:
        """Overwrite the stored `page` for each `dataset_name` in `pages`, leaving other pages unchanged.

        Each task writes its pages to temporary files and renames them, so readers never see a partial write.
        This requires an Arrow-supported file system. Otherwise, Spark stages the pages and the driver renames them.
        """
        file_system, hadoop_path = resolve_hadoop_path(self.spark, self.folder)
        uri = file_system.makeQualified(hadoop_path).toUri()
        if uri.getScheme() not in _ARROW_SCHEMES:
            self._write_through_staging(pages)
            return
        arrow_uri = f"{_ARROW_SCHEMES[uri.getScheme()]}://{uri.getAuthority() or ''}{quote(uri.getPath())}"

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            arrow_fs, root = fs.FileSystem.from_uri(arrow_uri)
            for batch in batches:
                for row in batch.to_pylist():
                    target = f"{root}/{row['path']}"
                    arrow_fs.create_dir(target.rpartition("/")[0])
                    with arrow_fs.open_output_stream(
                        temp_path := f"{target}.{uuid.uuid4().hex}"
                    ) as file:
                        file.write(row["page"].encode())
                    arrow_fs.move(temp_path, target)
                yield batch.select(["path"])

        output_df = pages.selectExpr(
            f"{page_path('dataset_name')} AS path", "concat(page, '\\n') AS page"
        )
        output_df.mapInArrow(write_partition, "path string").write.format("noop").save(
            mode="append"
        )

    def read(self) -> DataFrame:
        """Return the relative path (`path`) and content (`page`) of every stored page."""
        pattern = f"{self.folder}/*/{PAGE_FILE}"
        file_system, page_glob = resolve_hadoop_path(self.spark, pattern)
        if not file_system.globStatus(page_glob):
            return create_local_dataframe(self.spark, [], "path string, page string")
        files_df = self.spark.read.text(pattern, wholetext=True)
        return files_df.selectExpr(
            "substring_index(_metadata.file_path, '/', -2) AS path", "value AS page"
        )

    def _write_through_staging(self, pages: DataFrame) -> None:
        staging = f"{self.folder}/_staging-{uuid.uuid4().hex}"
        pages.selectExpr(
            f"{_subfolder_expr('dataset_name')} AS name", "page"
        ).write.partitionBy("name").text(staging)
        file_system, part_glob = resolve_hadoop_path(
            self.spark, f"{staging}/name=*/part-*"
        )

        def commit_file(part_file) -> None:
            name = part_file.getParent().getName().removeprefix("name=")
            _, target = resolve_hadoop_path(
                self.spark, f"{self.folder}/{name}/{PAGE_FILE}"
            )
            file_system.mkdirs(target.getParent())
            # Fall back to copying because some file systems can't rename over an existing file.
            if not file_system.rename(part_file, target):
                copy = self.spark._jvm.org.apache.hadoop.fs.FileUtil.copy
                copy(
                    file_system,
                    part_file,
                    file_system,
                    target,
                    False,
                    True,
                    file_system.getConf(),
                )

        map_concurrently(
            self.spark,
            commit_file,
            [status.getPath() for status in file_system.globStatus(part_glob)],
        )
        file_system.delete(resolve_hadoop_path(self.spark, staging)[1], True)


def _subfolder_expr(dataset_name: str) -> str:
    """Return SQL for a dataset's subdirectory, hashing names that could cause collisions or path traversal."""
    is_safe_name = rf"{dataset_name} RLIKE r'^[A-Z0-9_]{{1,250}}\z'"
    return f"IF({is_safe_name}, lower({dataset_name}), concat('dataset-', sha2({dataset_name}, 256)))"

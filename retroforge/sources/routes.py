"""Route files: JSON arrays of route trees, as a Spark data source.

A file passes through its task tree by tree, so it may be larger than the memory of
a task.  Files are read in parallel, from any file system that Arrow can open.
"""

from __future__ import annotations

import codecs
from collections.abc import Iterator

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from retroforge.functions.trees import array_elements

CHUNK_BYTES = 1 << 20


class RouteFile(InputPartition):
    """One file, read by one task."""


class RouteFileReader(DataSourceReader):
    def __init__(self, path: str) -> None:
        self.path = path

    def partitions(self) -> list[RouteFile]:
        """The file itself, or all files of a folder and its subfolders but hidden ones."""
        system, path = fs.FileSystem.from_uri(self.path)
        if system.get_file_info(path).type == fs.FileType.File:
            return [RouteFile(self.path)]
        found = system.get_file_info(fs.FileSelector(path, recursive=True))
        base = self.path.rstrip("/")
        return [RouteFile(base + info.path[len(path.rstrip("/")):]) for info in sorted(found, key=lambda info: info.path)
                if info.type == fs.FileType.File and info.base_name[0] not in "._"]

    def read(self, partition: RouteFile) -> Iterator[tuple[str, int, str]]:
        system, path = fs.FileSystem.from_uri(partition.value)
        decoder = codecs.getincrementaldecoder("utf-8")()
        with system.open_input_stream(path) as stream:  # unpacks .gz and the like
            chunks = iter(lambda: stream.read(CHUNK_BYTES), b"")
            for position, tree in array_elements(decoder.decode(chunk) for chunk in chunks):
                yield partition.value, position, tree


class RouteFiles(DataSource):
    """``spark.read.format("route_files").load(path)``: a row for each tree of each file."""

    @classmethod
    def name(cls) -> str:
        return "route_files"

    def schema(self) -> str:
        return "file string, position int, tree_json string"

    def reader(self, schema) -> RouteFileReader:
        return RouteFileReader(self.options["path"])


def read_routes(spark: SparkSession, path: str, kind: str = "found") -> DataFrame:
    """Trees of a route file, or of all files in a folder: ``route_id, target_id, kind, route_rank, tree_json``.

    The trees of a file are the routes of one target, best first.  Ids come from the file's path.
    """
    spark.dataSource.register(RouteFiles)
    trees = spark.read.format(RouteFiles.name()).load(path)
    return trees.select(F.xxhash64("file", "position").alias("route_id"), F.xxhash64("file").alias("target_id"),
                        F.lit(kind).alias("kind"), F.col("position").alias("route_rank"), "tree_json")


def write_routes(trees: DataFrame, path: str, file_by: str = "target_id") -> None:
    """The trees of each ``file_by`` value as a JSON array, by ``route_rank``, in a folder ``<file_by>=<value>``.

    Each tree is a line, so a file passes through its task row by row.
    """
    order = Window.partitionBy(file_by).orderBy("route_rank", "route_id")
    start = F.when(F.lag("route_id").over(order).isNull(), F.lit("[")).otherwise(F.lit(","))
    end = F.when(F.lead("route_id").over(order).isNull(), F.lit("]")).otherwise(F.lit(""))
    lines = trees.withColumn("value", F.concat(start, "tree_json", end)).sortWithinPartitions(file_by, "route_rank", "route_id")
    lines.select(file_by, "value").write.partitionBy(file_by).text(path)

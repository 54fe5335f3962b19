"""File utilities for any file system accessible to the Spark session."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tillbook.operators.relational import broadcast_if_small, observe_metrics
from tillbook.session import new_shared_path


class Folder:
    """A directory on a Hadoop file system. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._hadoop = spark._jvm.org.apache.hadoop
        self._path_class = self._hadoop.fs.Path
        hadoop_path = self._path_class(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._fs.makeQualified(hadoop_path).toString()

    def child(self, name: str) -> str:
        """Return the fully qualified path of `name`."""
        return f"{self.path}/{name}"

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._locate(name))

    def size(self, name: str) -> int:
        """Return the size in bytes of a file or directory tree, or 0 if it does not exist."""
        return (
            self._fs.getContentSummary(self._locate(name)).getLength()
            if self.exists(name)
            else 0
        )

    def matches(self, pattern: str) -> list[str]:
        """Return the sorted relative paths matching a glob, fetched as one string to avoid a JVM call per path."""
        statuses = self._fs.globStatus(self._locate(pattern))
        if not statuses:
            return []
        paths = self._hadoop.fs.FileUtil.stat2Paths(statuses)
        joined_paths = self.spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(
            paths
        )
        return sorted(f",{joined_paths[1:-1]}".split(f",{self.path}/")[1:])

    def files(self) -> dict[str, int]:
        """Treat this path as a glob and list matching files and files directly inside matching directories.

        The result maps full paths to modification times in milliseconds. Unlike Spark's file
        sources, it includes empty files and names that start with `_` or `.`.
        """
        glob_matches = self._fs.globStatus(self._path_class(self.path)) or []
        statuses = (
            status
            for match in glob_matches
            for status in self._fs.listStatus(match.getPath())
        )
        return {
            status.getPath().toString(): status.getModificationTime()
            for status in statuses
            if status.isFile()
        }

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        self.create_bytes(name, text.encode())

    def create_bytes(self, name: str, content: bytes) -> None:
        """Create a file atomically. Raise `FileExistsError` rather than overwrite an existing file."""
        target_path = self._locate(name)
        temp_path = self._path_class(
            target_path.getParent(), f"_draft-{uuid.uuid4().hex}"
        )
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(self.child(name))

    def _locate(self, name: str):
        return self._path_class(self.child(name))


class Scratch(Folder):
    """A temporary directory in the cluster's shared storage, deleted when its `with` block exits."""

    def __init__(self, spark: SparkSession):
        super().__init__(spark, new_shared_path(spark, "scratch"))

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info) -> None:
        self._fs.delete(self._path_class(self.path), True)

    def until_exit(self) -> "Scratch":
        """Keep the directory until the application exits, for results that are read after a job returns."""
        self._fs.mkdirs(self._path_class(self.path))
        self._fs.deleteOnExit(self._path_class(self.path))
        return self

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize `df` to Parquet and read it back, so that the result survives executor loss."""
        path = self.child(uuid.uuid4().hex)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def keep_counted(self, df: DataFrame) -> tuple[DataFrame, int]:
        """Materialize `df` with `keep` and also return its row count, without an extra pass."""
        df, observation = observe_metrics(df, count=count("*"))
        return self.keep(df), observation.get["count"]

    def keep_lookup(self, df: DataFrame) -> DataFrame:
        """Materialize a narrow lookup table with `keep` and broadcast it if its row count is small."""
        return broadcast_if_small(*self.keep_counted(df))

    def unseen(self, df: DataFrame, existing_df: DataFrame, key: str) -> DataFrame:
        """Return the rows of `df` whose `key` is not in `existing_df`.

        Keys are compared first, so that large rows are filtered without a shuffle when few keys are new.
        """
        return df.join(
            self.keep_lookup(df.select(key).subtract(existing_df.select(key))),
            key,
            "left_semi",
        )

"""File system helpers that work on any file system Spark is configured to use."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager, suppress

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import materialize, new_scratch_path


class Folder:
    """A folder accessed through the Hadoop FileSystem API. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @property
    def uri(self) -> str:
        """The fully qualified, percent-encoded URI of the folder."""
        return self._fs.makeQualified(self._at("")).toUri().toString()

    def exists(self, name: str = "") -> bool:
        """Check whether the folder, or the named entry in it, exists."""
        return self._fs.exists(self._at(name))

    def is_file(self, name: str) -> bool:
        return self._fs.getFileStatus(self._at(name)).isFile()

    def create(self) -> None:
        self._fs.mkdirs(self._at(""))

    def names(self, pattern: str = "*") -> list[str]:
        """List the relative paths of the entries that match a glob pattern."""
        depth = pattern.count("/") + 1
        matches = self._fs.globStatus(self._at(pattern)) or []
        return [
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        ]

    def size(self, name: str = "") -> int:
        """Return the total size in bytes of all files under the folder, or under the named entry in it."""
        return self._fs.getContentSummary(self._at(name)).getLength()

    def read_text(self, name: str) -> str:
        with closing(self._fs.open(self._at(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, name: str, text: str) -> None:
        with closing(self._fs.create(self._at(name), False)) as stream:
            stream.write(text.encode())

    def copy_texts(self, pattern: str, target: "Folder") -> None:
        """Copy small text files that match a glob pattern to ``target``, preserving their relative paths."""
        for name in self.names(pattern):
            target.write_text(name, self.read_text(name))

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame in a new subfolder."""
        return materialize(df, f"{self.path}/{uuid.uuid4().hex}")

    def move(self, name: str, target: str) -> None:
        """Move an entry within the same file system, tolerating another process moving it first."""
        destination = self._hadoop_path(target)
        self._fs.mkdirs(destination.getParent())
        if not self._fs.exists(destination):
            with suppress(Py4JJavaError):
                self._fs.rename(self._at(name), destination)
        if not self._fs.exists(destination):
            raise OSError(f"Could not move {self.path}/{name} to {target}")

    def add_once(self, name: str, write_fn: Callable[[str], None]) -> bool:
        """Atomically publish the subfolder ``name``. Return False if another writer published it first.

        ``write_fn`` populates a hidden staging folder, which is then renamed. Hadoop moves a folder *into* an
        existing target, so a writer detects a lost race by finding its staging folder nested inside the target.
        """
        if self.exists(name):
            return False
        staging_name = f".pending-{uuid.uuid4().hex}"
        write_fn(f"{self.path}/{staging_name}")
        renamed = self._fs.rename(self._at(staging_name), self._at(name))
        if not self.exists(name):
            raise OSError(f"Could not publish {self.path}/{name}")
        return renamed and not self.exists(f"{name}/{staging_name}")

    @classmethod
    @contextmanager
    def temporary(cls, spark: SparkSession, label: str) -> Iterator["Folder"]:
        """Create a temporary folder in the shared scratch space and delete it on exit."""
        folder = cls(spark, new_scratch_path(spark, label))
        folder.create()
        try:
            yield folder
        finally:
            folder._fs.delete(folder._at(""), True)

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

"""File system utilities built on the Hadoop FileSystem that Spark resolves for a location."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class Folder:
    """A directory on a Hadoop-compatible file system. Names are paths relative to this directory."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = location.rstrip("/")
        self._spark = spark
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path().getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def _path(self, name: str = ""):
        return self._path_class(f"{self.location}/{name}")

    @property
    def qualified_location(self) -> str:
        """The fully qualified location, including the scheme, as it appears in Spark's file listings."""
        return self._system.makeQualified(self._path()).toString().rstrip("/")

    def exists(self, name: str = "") -> bool:
        return self._system.exists(self._path(name))

    def is_file(self) -> bool:
        return self._system.isFile(self._path())

    def folders(self, pattern: str) -> list[str]:
        """Return the relative paths of the non-hidden directories that match the glob `pattern`."""
        statuses = [
            status
            for status in self._system.globStatus(self._path(pattern)) or []
            if status.isDirectory()
        ]
        path_parts = [
            status.getPath().toString().split("/")[-pattern.count("/") - 1 :]
            for status in statuses
        ]
        return [
            "/".join(parts)
            for parts in path_parts
            if not any(part.startswith(("_", ".")) for part in parts)
        ]

    def entries(self, name: str = "") -> list[str]:
        """List a directory's non-hidden direct children, or return an empty list if it does not exist."""
        statuses = (
            self._system.listStatus(self._path(name)) if self.exists(name) else []
        )
        return sorted(
            entry
            for status in statuses
            if not (entry := status.getPath().getName()).startswith(("_", "."))
        )

    def size(self, name: str = "") -> int:
        """Return the total size in bytes of all files under a directory."""
        return self._system.getContentSummary(self._path(name)).getLength()

    def first_file(self, prefix: str = "") -> str:
        """Return the first non-hidden file under `prefix`, or "" if there is none.

        Searches recursively without a full listing. A non-empty `prefix` must end in a slash.
        """
        statuses = (
            self._system.listStatusIterator(self._path(prefix))
            if self.exists(prefix)
            else None
        )
        while statuses is not None and statuses.hasNext():
            status = statuses.next()
            if not (entry := status.getPath().getName()).startswith(("_", ".")):
                if file := (
                    self.first_file(f"{prefix}{entry}/")
                    if status.isDirectory()
                    else prefix + entry
                ):
                    return file
        return ""

    def partition_columns(self) -> list[str]:
        """Infer a Parquet table's partition columns from its directory structure."""
        return [segment.split("=")[0] for segment in self.first_file().split("/")[:-1]]

    def read_parquet(self, like: DataFrame | None = None) -> DataFrame:
        """Read an arbitrary Parquet table with schema merging, appending any missing columns from `like`.

        Partition paths are untyped, so partition columns take their types from `like`. This prevents a string such as
        "007" from being inferred as the integer 7.
        """
        declared = {
            field.name.lower(): field for field in ([] if like is None else like.schema)
        }
        partition_cols = {name.lower() for name in self.partition_columns()}
        merged_df = self._spark.read.parquet(self.location, mergeSchema=True)
        stored = {field.name.lower(): field for field in merged_df.schema}
        fields = stored | {
            name: field
            for name, field in declared.items()
            if name in partition_cols or name not in stored
        }
        return self._spark.read.schema(StructType(list(fields.values()))).parquet(
            self.location
        )

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write `text` to a new file. Fails if the file already exists."""
        stream = self._system.create(self._path(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> None:
        """Rename a fully written file or directory. Fails if the destination exists."""
        if self.exists(new_name):
            raise FileExistsError(f"{self.location}/{new_name}")
        if not self._system.rename(self._path(name), self._path(new_name)):
            error_class = FileExistsError if self.exists(new_name) else OSError
            raise error_class(
                f"could not rename {name} to {new_name} in {self.location}"
            )

    def move(self, name: str, destination: str) -> None:
        """Move a file or directory to `destination` on the same file system. Fails if the destination exists."""
        target_path = self._path_class(destination)
        if self._system.exists(target_path):
            raise FileExistsError(destination)
        self._system.mkdirs(target_path.getParent())
        if not self._system.rename(self._path(name), target_path):
            raise OSError(f"could not move {self.location}/{name} to {destination}")

    def remove_own(self, name: str) -> None:
        """Delete a path recursively. Only use this for generated paths that the caller created in the current run."""
        self._system.delete(self._path(name), True)

    def remove_own_at_exit(self, name: str) -> None:
        """Like `remove_own`, but defer the deletion until the application exits."""
        self._system.deleteOnExit(self._path(name))

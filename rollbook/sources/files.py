"""Directory listing and small text file I/O on any file system the session can access."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A file or directory, accessed through the Hadoop FileSystem API with the session's configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        unqualified_path = path_class(str(path))
        self._file_system = unqualified_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._path = self._file_system.makeQualified(unqualified_path)
        self.uri: str = self._path.toString()

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self.uri}/{name}")

    @property
    def depth(self) -> int:
        """The number of path components below the file system root."""
        return self._path.depth()

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._file_system.listStatus(self._path)
        )

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._file_system.getContentSummary(self._path).getLength()

    def modified_millis(self) -> int:
        return self._file_system.getFileStatus(self._path).getModificationTime()

    def modification_times(self) -> dict[str, int]:
        """Return the modification time of each directory entry in epoch milliseconds, keyed by name."""
        entries = self._file_system.listStatus(self._path)
        return {
            status.getPath().getName(): status.getModificationTime()
            for status in entries
        }

    def read_text(self) -> str:
        stream = self._file_system.open(self._path)
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write ``text`` to a new file, failing if the file already exists."""
        _write(self._file_system, self._path, text)

    def replace_text(self, text: str) -> None:
        """Replace this file atomically by renaming a temporary file, so readers never see a partial write."""
        temp_path = self._path.suffix(f".{uuid4().hex}.tmp")
        if self.uri.startswith("file:"):
            # Use the raw file system: a local replace is atomic only if there is no checksum sidecar file.
            raw_fs = self._file_system.getRawFileSystem()
            _write(raw_fs, temp_path, text)
            if not raw_fs.rename(temp_path, self._path):
                raise OSError(f"cannot replace {self.uri}")
            return
        _write(self._file_system, temp_path, text)
        hadoop = self._spark._jvm.org.apache.hadoop.fs
        rename_options = self._spark.sparkContext._gateway.new_array(
            hadoop.Options.Rename, 1
        )
        rename_options[0] = hadoop.Options.Rename.OVERWRITE
        file_context = hadoop.FileContext.getFileContext(
            self._path.toUri(), self._file_system.getConf()
        )
        file_context.rename(temp_path, self._path, rename_options)

    def rename_to(self, target: "Location") -> bool:
        """Rename this file unless ``target`` already exists, and return whether it was renamed."""
        return not target.exists() and self._file_system.rename(
            self._path, target._path
        )

    def delete(self) -> None:
        self._file_system.delete(self._path, True)


def _write(file_system, path, text: str) -> None:
    stream = file_system.create(path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()

"""File operations that Spark's writers lack, for any file system Spark can write to."""

from collections import defaultdict
from uuid import uuid4

from pyspark.sql import SparkSession

# Subdirectory names generated by this run, keyed by parent path. This run may safely delete them.
_owned_names: dict[str, set[str]] = defaultdict(set)


class HadoopFolder:
    """A directory accessed through the Hadoop FileSystem API. Methods take names relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._gateway = spark.sparkContext._gateway
        self._hadoop = self._gateway.jvm.org.apache.hadoop.fs
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._hadoop.Path(path).getFileSystem(self._settings)
        self.path = self._files.makeQualified(self._hadoop.Path(path)).toString()
        self._scheme = self._files.getUri().getScheme()
        if self._scheme == "file":
            # The raw local file system renames atomically and writes no checksum files.
            self._files = self._files.getRawFileSystem()

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def exists(self, name: str) -> bool:
        return self._files.exists(self._path(name))

    def is_folder(self, name: str) -> bool:
        return self._files.isDirectory(self._path(name))

    def names_in(self, name: str) -> list[str]:
        """Return a subdirectory's sorted entry names, excluding Spark marker and checksum files."""
        names = (
            entry.getPath().getName()
            for entry in self._files.listStatus(self._path(name))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size_of(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a subdirectory."""
        return self._files.getContentSummary(self._path(name)).getLength()

    def new_name(self, prefix: str) -> str:
        """Generate a unique subdirectory name and register it for cleanup by ``discard_own``."""
        name = prefix + uuid4().hex
        _owned_names[self.path].add(name)
        return name

    def make_folder(self, name: str) -> None:
        self._files.mkdirs(self._path(name))

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small file. It must not exist yet."""
        stream = self._files.create(self._path(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def replace_text(self, name: str, text: str) -> None:
        """Create or replace a small file without exposing a partial write to readers."""
        temp_name = f"_draft-{uuid4().hex}"
        self.write_text(temp_name, text)
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry. A file overwrites an existing one, atomically on local disk and HDFS."""
        source = self._path(name)
        target = self._path(new_name)
        if self._files.rename(source, target):
            return
        if self._scheme == "file":
            raise OSError(f"cannot rename {self / name} to {self / new_name}")
        # On HDFS, renaming over an existing file requires the FileContext API.
        rename_enum = getattr(self._hadoop, "Options$Rename")
        options = self._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        context = self._hadoop.FileContext.getFileContext(
            self._files.getUri(), self._settings
        )
        context.rename(source, target, options)

    def discard(self, name: str) -> None:
        """Delete a subdirectory. The caller must have named and created it in this run."""
        self._files.delete(self._path(name), True)

    def discard_own(self, except_for: set[str]) -> None:
        """Delete the subdirectories named by ``new_name`` in this run, excluding ``except_for``."""
        for name in _owned_names[self.path] - except_for:
            self.discard(name)
        _owned_names[self.path] &= except_for

    def _path(self, name: str):
        return self._hadoop.Path(self / name)

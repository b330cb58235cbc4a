"""Directory operations on any Hadoop-compatible file system: HDFS, an object store or a local disk."""

from pyspark.sql import SparkSession


class Folder:
    """File system operations on paths relative to a root directory. Not used to read or write table data."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.root = root.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._locate("").getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    @property
    def scheme(self) -> str:
        """The file system's URI scheme, such as ``hdfs`` or ``file``."""
        return self._fs.getUri().getScheme()

    @property
    def uri(self) -> str:
        """The fully qualified root URI, including scheme and host, so it resolves the same way on every node."""
        return self._fs.makeQualified(self._locate("")).toUri().toString()

    def path(self, relative_path: str) -> str:
        """Return the full path for use with Spark readers and writers."""
        return f"{self.root}/{relative_path}" if relative_path else self.root

    def exists(self, relative_path: str = "") -> bool:
        """Return whether a file or directory exists at the path."""
        return self._fs.exists(self._locate(relative_path))

    def make(self, relative_path: str = "") -> None:
        """Create a directory and its parents if they do not exist."""
        if not self._fs.mkdirs(self._locate(relative_path)):
            raise OSError(f"cannot create {self.path(relative_path)}")

    def names(self, relative_path: str = "") -> list[str]:
        """Return sorted entry names, excluding those Spark treats as hidden, or ``[]`` if the directory is missing."""
        if not self.exists(relative_path):
            return []
        statuses = self._fs.listStatus(self._locate(relative_path))
        names = (statuses[index].getPath().getName() for index in range(len(statuses)))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. Fail if the target already exists."""
        if self.exists(target):
            raise FileExistsError(self.path(target))
        self.make(target.rpartition("/")[0])
        if not self._fs.rename(self._locate(source), self._locate(target)):
            raise OSError(f"cannot move {self.path(source)} to {self.path(target)}")

    def write(self, relative_path: str, content: bytes) -> None:
        """Write a small file. Fail if it already exists."""
        stream = self._fs.create(self._locate(relative_path), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read(self, relative_path: str) -> bytes:
        """Read a small file into memory."""
        stream = self._fs.open(self._locate(relative_path))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def set_modified(self, relative_path: str, epoch_millis: int) -> None:
        """Set the modification time, which file stream sources use to order their input."""
        self._fs.setTimes(self._locate(relative_path), epoch_millis, -1)

    def discard(self, relative_path: str) -> None:
        """Recursively delete an entry that the caller created in this run. The root is never deleted."""
        if not relative_path:
            raise ValueError("only an entry inside the folder can be discarded")
        self._fs.delete(self._locate(relative_path), True)

    def _locate(self, relative_path: str):
        return self._hadoop_path(self.path(relative_path))

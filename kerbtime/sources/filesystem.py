"""Hadoop FileSystem operations that the DataFrame API does not provide."""

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop-compatible file system. It may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(
            spark.sparkContext._jvm, "org.apache.hadoop.fs.Path"
        )
        self._root = self._hadoop_path(self.path)
        self._fs = self._root.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def uri(self) -> str:
        """Return the folder's fully qualified URI, including the scheme."""
        return self._fs.makeQualified(self._root).toUri().toASCIIString()

    def create(self) -> None:
        """Create the folder and any missing parents."""
        self._fs.mkdirs(self._root)

    def names(self, prefix: str = "") -> list[str]:
        """Return the sorted names of the entries that start with `prefix`."""
        if not self._fs.exists(self._root):
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._root)
        )
        return sorted(name for name in names if name.startswith(prefix))

    def has(self, name: str) -> bool:
        """Return whether an entry with this name exists."""
        return self._fs.exists(self._entry(name))

    def size_in_bytes(self) -> int:
        """Return the total size of all files in the folder and its subfolders."""
        return self._fs.getContentSummary(self._root).getLength()

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._fs.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small text file."""
        self.publish_bytes(name, text.encode())

    def publish_bytes(self, name: str, content: bytes) -> None:
        """Atomically create a small file by writing a temporary file and renaming it."""
        temp_name = f".{name}.draft"
        stream = self._fs.create(self._entry(temp_name))
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_name, f"{self.path}/{name}")

    def move(self, name: str, target: str) -> None:
        """Rename an entry to the path `target`, which must not already exist."""
        destination = self._hadoop_path(target)
        if self._fs.exists(destination):
            raise FileExistsError(target)
        if not self._fs.rename(self._entry(name), destination):
            raise OSError(f"could not move {self.path}/{name} to {target}")

    def remove(self, name: str) -> None:
        """Recursively delete an entry. Use only for entries created by the current run."""
        self._fs.delete(self._entry(name), True)

    def _entry(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

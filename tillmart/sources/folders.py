"""Basic file operations on any Hadoop-compatible file system."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the Hadoop FileSystem API. Name arguments are relative to its path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._new_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def child(self, name: str) -> str:
        return f"{self.path}/{name}"

    def qualified(self, name: str) -> str:
        """Return a fully qualified path, independent of the working directory and default file system."""
        return self._fs.makeQualified(self._at(name)).toString()

    def names(self, subfolder: str) -> list[str]:
        """Return the sorted entry names in a subfolder, or an empty list if it does not exist."""
        if not self._fs.exists(self._at(subfolder)):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._at(subfolder))
        )

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._at(name))

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._fs.getContentSummary(self._at(name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically by writing a temporary file and renaming it."""
        temp_name = f"_draft-{uuid4().hex}"
        stream = self._fs.create(self._at(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or folder, raising ``FileExistsError`` if the destination exists."""
        destination = self._at(new_name)
        if self._fs.exists(destination):
            raise FileExistsError(self.child(new_name))
        self._fs.mkdirs(destination.getParent())
        if not self._fs.rename(self._at(name), destination):
            raise OSError(f"could not rename {self.child(name)} to {new_name}")

    def make(self, name: str) -> str:
        self._fs.mkdirs(self._at(name))
        return self.child(name)

    def make_temporary(self) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        name = f"scratch-{uuid4().hex}"
        path = self.make(name)
        self._fs.deleteOnExit(self._at(name))
        return path

    def _at(self, name: str):
        return self._new_path(self.child(name))

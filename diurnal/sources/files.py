"""Small-file I/O and directory listing on any Hadoop-compatible file system (HDFS, object store, local disk)."""

from pyspark.sql import SparkSession


class HadoopFolder:
    """A directory accessed through the session's Hadoop configuration. File names are relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._file_system = self._path_class(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def create(self) -> None:
        self._file_system.mkdirs(self._locate(""))

    def exists(self, name: str = "") -> bool:
        return self._file_system.exists(self._locate(name))

    def names(self, subfolder: str = "") -> list[str]:
        """List directory entries in sorted order, skipping hidden ones as Spark's readers do."""
        if not self.exists(subfolder):
            return []
        names = (
            status.getPath().getName()
            for status in self._file_system.listStatus(self._locate(subfolder))
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def read_text(self, name: str) -> str:
        stream = self._file_system.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        stream = self._file_system.create(self._locate(name), True)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def publish(self, temp_name: str, final_name: str) -> None:
        """Commit a fully written file by renaming it, so readers never see partial data. The target must not exist."""
        if self.exists(final_name) or not self._file_system.rename(
            self._locate(temp_name), self._locate(final_name)
        ):
            raise FileExistsError(
                f"{self.path}/{final_name} was written by someone else"
            )

    def _locate(self, name: str):
        return self._path_class(f"{self.path}/{name}")

"""Hadoop file system operations that Spark's readers and writers do not provide."""

from pyspark.sql import SparkSession


class Location:
    """A path on the Hadoop file system identified by its URI scheme."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self.file_system = self.hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self.file_system.exists(self.hadoop_path)

    def is_folder(self) -> bool:
        return (
            self.exists()
            and self.file_system.getFileStatus(self.hadoop_path).isDirectory()
        )

    def address(self) -> str:
        """Return the fully qualified URI, which resolves identically in every application."""
        return self.file_system.makeQualified(self.hadoop_path).toString()

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, excluding those Spark treats as hidden."""
        if not self.exists():
            return []
        entries = self.file_system.listStatus(self.hadoop_path)
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_text(self) -> str:
        stream = self.file_system.open(self.hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, data: bytes) -> None:
        """Create a small file, failing if it already exists."""
        stream = self.file_system.create(self.hadoop_path, False)
        try:
            stream.write(data)
        finally:
            stream.close()

    def publish_as(self, target: "Location") -> None:
        """Rename a fully written file or directory to ``target``, which must not exist."""
        if target.exists():
            raise FileExistsError(target.path)
        self.file_system.mkdirs(target.hadoop_path.getParent())
        if not self.file_system.rename(self.hadoop_path, target.hadoop_path):
            raise OSError(f"could not rename {self.path} to {target.path}")

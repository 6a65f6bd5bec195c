"""File system operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


class Location:
    """A file system path resolved with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self._settings = spark.sparkContext._jsc.hadoopConfiguration()
        self._path = self._hadoop("Path")(self.path)
        self._files = self._path.getFileSystem(self._settings)

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def _java(self, name: str):
        return getattr(self.spark._jvm, name)

    def _hadoop(self, name: str):
        return self._java(f"org.apache.hadoop.fs.{name}")

    def absolute(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def matches(self) -> list["Location"]:
        """Return the existing locations that match this path, which may be a glob pattern."""
        statuses = self._files.globStatus(self._path) or []
        return [
            Location(self.spark, status.getPath().toString()) for status in statuses
        ]

    def reading_options(self) -> dict[str, bool]:
        """Return the reader options needed to discover all files under this path.

        By default, Spark reads ``name=value`` partition directories and silently skips any others.
        """
        names = (name for match in self.matches()[:1] for name in match.names())
        return {"recursiveFileLookup": not any("=" in name for name in names)}

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        # Fetch the listing as one string, "{dir/a,dir/b}", to avoid a Py4J round trip per entry.
        paths = self._hadoop("FileUtil").stat2Paths(self._files.listStatus(self._path))
        listing = self._java("org.apache.commons.lang3.ArrayUtils").toString(paths)[
            1:-1
        ]
        if not listing:
            return []
        parent_dir = paths[0].getParent().toString().rstrip("/")
        return sorted(f",{listing}".split(f",{parent_dir}/")[1:])

    def read_note(self) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_note(self, content: str) -> None:
        """Create a small UTF-8 file; fails if it exists."""
        self.write_bytes(content.encode())

    def write_bytes(self, content: bytes) -> None:
        """Create a small file; fails if it exists."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    def note_once(self, name: str, content: str) -> str:
        """Atomically create a file in this directory if absent, and return its stored content."""
        target = self / name
        if not target.exists():
            with self.staging() as staged:
                staged.write_note(content)
                staged.rename(target)
        return target.read_note()

    def rename(self, target: "Location", *, replace: bool = False) -> None:
        """Atomically rename to ``target``; fails if it exists, unless ``replace`` is set."""
        rename_enum = self._hadoop("Options$Rename")
        options = self.spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE if replace else rename_enum.NONE
        context = self._hadoop("FileContext").getFileContext(
            self._files.getUri(), self._settings
        )
        context.rename(self._path, target._path, options)

    def make_folder_for_this_run(self) -> None:
        """Create this directory and mark it for deletion on exit; fails if it exists."""
        if self.exists():
            raise FileExistsError(self.path)
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    @contextmanager
    def staging(self) -> Iterator["Location"]:
        """Yield a unique child path that readers ignore, and delete anything left there on exit."""
        staged = self / f"_staging-{uuid.uuid4().hex}"
        try:
            yield staged
        finally:
            self._files.delete(staged._path, True)


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the input file paths of ``df`` as a DataFrame, keeping the list inside the JVM."""
    spark = df.sparkSession
    paths = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    return DataFrame(spark._jsparkSession.createDataset(paths, encoder).toDF(), spark)


def write_single_file(df: DataFrame, output_dir: str, name: str) -> str:
    """Write a small text column to ``output_dir/name``, atomically replacing any existing file."""
    parent = Location(df.sparkSession, output_dir)
    target = parent / name
    with parent.staging() as staged:
        df.coalesce(1).write.text(staged.path, compression="none")
        (part_file,) = [entry for entry in staged.names() if entry.startswith("part-")]
        (staged / part_file).rename(target, replace=True)
    return target.path

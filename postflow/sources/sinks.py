"""Result tables: a relational table over JDBC, or a Parquet table folder.

Both offer the same operations (append, replace, read), so a job is written
once and pointed at PostgreSQL in production or at a table folder in a
shared file system.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from postflow.config import ensure_checkpoint_dir


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return fs.exists(p)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and those above it, unless they exist."""
    fs, p = _fs_path(spark, path)
    fs.mkdirs(p)


def mark_complete(spark: SparkSession, path: str) -> None:
    """Write the ``_COMPLETE`` marker of a folder whose writes have finished."""
    fs, p = _fs_path(spark, path.rstrip("/") + "/_COMPLETE")
    fs.create(p, True).close()


def is_complete(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, path.rstrip("/") + "/_COMPLETE")


def committed(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write to ``path`` finished (its ``_SUCCESS`` marker)."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder, hidden ones left out; none when it doesn't exist."""
    fs, p = _fs_path(spark, path)
    names = [st.getPath().getName() for st in fs.listStatus(p)] if fs.exists(p) else []
    return [n for n in names if not n.startswith(".")]


def folder_size(spark: SparkSession, path: str) -> int:
    """Bytes of all files in a folder."""
    fs, p = _fs_path(spark, path)
    return fs.getContentSummary(p).getLength()


def folders_with(spark: SparkSession, pattern: str) -> list[str]:
    """The folders of all files that match ``pattern``, the first in name order
    where one folder has several such sub-folders."""
    fs, p = _fs_path(spark, pattern)
    first = {}
    for st in fs.globStatus(p) or []:
        folder = st.getPath().getParent()
        first.setdefault(folder.getParent().toString(), folder.toString())
    return list(first.values())


def create_once(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small file; False when it exists already."""
    fs, p = _fs_path(spark, path)
    if fs.exists(p):
        return False
    try:
        out = fs.create(p, False)
    except Py4JJavaError:
        if fs.exists(p):
            return False
        raise
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    return True


def read_small(spark: SparkSession, path: str) -> str:
    """The text of a small file."""
    fs, p = _fs_path(spark, path)
    stream = fs.open(p)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


@dataclass
class Table:
    """A result table.

    ``path`` names a Parquet table folder. ``url`` plus ``name`` name a JDBC
    table; ``options`` carries driver, user, password, batchsize and so on.

    A folder table keeps numbered versions (``v=0``, ``v=1``, ...). Appends
    go to the current version; ``replace`` writes the new content as the
    next version, and readers take the newest committed one. Nothing is
    deleted, so a failed replace leaves the previous version in place and
    old versions can be expired by a separate clean-up.
    """

    path: str | None = None
    url: str | None = None
    name: str | None = None
    options: dict = field(default_factory=dict)

    @property
    def is_jdbc(self) -> bool:
        return self.url is not None

    def _jdbc_opts(self) -> dict:
        return {"url": self.url, "dbtable": self.name, **self.options}

    def _version_path(self, v: int) -> str:
        return f"{self.path.rstrip('/')}/v={v}"

    def _versions(self, spark: SparkSession) -> list[int]:
        fs, p = _fs_path(spark, self.path)
        if not fs.exists(p):
            return []
        out = []
        for st in fs.listStatus(p):
            name = st.getPath().getName()
            if st.isDirectory() and name.startswith("v="):
                out.append(int(name[2:]))
        return sorted(out)

    def current_version(self, spark: SparkSession) -> int | None:
        """The newest committed version, if any."""
        for v in reversed(self._versions(spark)):
            if committed(spark, self._version_path(v)):
                return v
        return None

    def append(self, df: DataFrame) -> None:
        """Append rows, creating the table when it does not exist."""
        if self.is_jdbc:
            df.write.format("jdbc").options(**self._jdbc_opts()).mode("append").save()
            return
        v = self.current_version(df.sparkSession)
        df.write.mode("append").parquet(self._version_path(0 if v is None else v))

    def replace(self, df: DataFrame) -> None:
        """Replace the whole content. ``df`` may read this same table: a folder
        table writes a new version beside the one being read, and a database
        table is replaced from a reliable checkpoint of the new rows."""
        spark = df.sparkSession
        if self.is_jdbc:
            ensure_checkpoint_dir(spark)
            df = df.checkpoint(eager=True)
            df.write.format("jdbc").options(**self._jdbc_opts()).option("truncate", "true") \
                .mode("overwrite").save()
            return
        versions = self._versions(spark)
        df.write.mode("errorifexists").parquet(self._version_path(versions[-1] + 1 if versions else 0))

    def read(self, spark: SparkSession, schema=None, partition_column: str | None = None,
             num_partitions: int | None = None, bounds: tuple[int, int] | None = None) -> DataFrame:
        """Read the table; for JDBC, optionally in parallel ranges of
        ``partition_column``."""
        if self.is_jdbc:
            r = spark.read.format("jdbc").options(**self._jdbc_opts())
            if partition_column:
                lo, hi = bounds
                r = (r.option("partitionColumn", partition_column)
                     .option("lowerBound", str(lo)).option("upperBound", str(hi))
                     .option("numPartitions", str(num_partitions or 8)))
            return r.load()
        v = self.current_version(spark)
        r = spark.read
        if schema is not None:
            r = r.schema(schema)
        if v is None:
            if schema is None:
                raise FileNotFoundError(f"no committed version of the table at {self.path}")
            return spark.createDataFrame([], schema)
        return r.parquet(self._version_path(v))

    def exists(self, spark: SparkSession) -> bool:
        if self.is_jdbc:
            try:
                self.read(spark).limit(0).collect()
                return True
            except Exception:
                return False
        return self.current_version(spark) is not None


def derby_url(folder: str) -> str:
    """An embedded Derby database in ``folder``, for single-process use and
    tests; production points ``Table.url`` at the real database."""
    if folder.startswith("file:"):
        folder = folder[len("file:"):]
    return f"jdbc:derby:{folder};create=true"


DERBY_OPTIONS = {"driver": "org.apache.derby.jdbc.EmbeddedDriver", "pushDownPredicate": "false"}


def embedded_derby_table(spark: SparkSession, folder: str, name: str) -> Table:
    """A table in an embedded Derby database under ``folder`` (one JVM only:
    local mode and tests). Derby's log goes to the same folder."""
    local = folder[len("file:"):] if folder.startswith("file:") else folder
    spark.sparkContext._jvm.java.lang.System.setProperty("derby.stream.error.file",
                                                         os.path.join(local, "derby.log"))
    return Table(url=derby_url(os.path.join(local, "db")), name=name, options=dict(DERBY_OPTIONS))

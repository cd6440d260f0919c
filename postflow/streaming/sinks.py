"""Streaming sinks built on ``foreachBatch``.

A micro-batch is known by the id of its streaming query, which Spark keeps in
the query's checkpoint, and its number in that query. A batch that is replayed
after a failure is skipped when it is already committed, so a table holds every
batch once even though ``foreachBatch`` is at-least-once. A query with a new
checkpoint starts at batch 0 again under a new id, and its batches are added.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from postflow.sources.sinks import create_once, folder_names, folders_with, read_small

BATCHES_PER_RUN = 2 ** 32


class BatchTable:
    """A Parquet table written one micro-batch folder at a time.

    ``_batch`` numbers the batches of all queries that wrote to the table, in
    the order in which the queries first wrote and then by batch. Every attempt
    at a batch has a folder of its own, and readers take committed ones only,
    so what a failed write leaves behind is never read.
    """

    def __init__(self, path: str):
        self.path = path
        self._runs: dict[str, int] = {}

    def batch_number(self, spark: SparkSession, batch_id: int, query: str = "") -> int:
        """The ``_batch`` number of a query's batch. The first batch of a new
        query claims the next free run number by creating its file."""
        if query not in self._runs:
            folder = os.path.join(self.path, "_runs")
            taken = sorted(int(n) for n in folder_names(spark, folder))
            known = {read_small(spark, os.path.join(folder, str(n))): n for n in taken}
            run = known.get(query)
            if run is None:
                run = taken[-1] + 1 if taken else 0
                while not create_once(spark, os.path.join(folder, str(run)), query):
                    run += 1
            self._runs[query] = run
        return self._runs[query] * BATCHES_PER_RUN + batch_id

    def write(self, df: DataFrame, batch_id: int, query: str = "") -> None:
        spark = df.sparkSession
        target = os.path.join(self.path, f"_batch={self.batch_number(spark, batch_id, query)}")
        if not folders_with(spark, os.path.join(target, "*", "_SUCCESS")):
            df.write.parquet(os.path.join(target, f"attempt-{uuid.uuid4().hex[:12]}"))

    def read(self, spark: SparkSession, schema: str | None = None) -> DataFrame:
        """All committed batches, with their ``_batch`` number; an empty frame
        of ``schema`` while no batch has been written."""
        folders = folders_with(spark, os.path.join(self.path, "_batch=*", "*", "_SUCCESS"))
        if folders:
            df = spark.read.option("basePath", self.path).parquet(*folders)
            return df.withColumn("_batch", F.col("_batch").cast("long"))
        if schema is None:
            raise FileNotFoundError(f"no committed batch of the table at {self.path}")
        return spark.createDataFrame([], schema + ", _batch bigint")

    def rows(self, spark: SparkSession, schema: str | None = None) -> DataFrame:
        return self.read(spark, schema).drop("_batch")

    def latest(self, spark: SparkSession, keys: list[str], schema: str | None = None) -> DataFrame:
        """For a changelog of updated aggregates: the row of each key from
        the latest batch that emitted it."""
        df = self.read(spark, schema)
        values = [c for c in df.columns if c not in keys and c != "_batch"]
        g = df.groupBy(*keys).agg(F.max_by(F.struct(*values), "_batch").alias("r"))
        return g.select(*keys, *[F.col("r")[c].alias(c) for c in values])


class ExactlyOnceJdbc:
    """A database table that receives each micro-batch exactly once.

    The batch is written by Spark's JDBC writer into a staging table (in
    parallel, replacing the previous stage). Then one database transaction
    copies the stage into the target and records (query, batch id) in a
    ledger table; if the ledger already holds the batch, the copy is
    skipped. A batch replayed after a failure therefore lands once, and the
    rows move inside the database, not through the driver. Table names may
    carry a schema (``public.posts``).
    """

    def __init__(self, url: str, table: str, query: str, options: dict | None = None):
        self.url, self.table, self.query = url, table, query
        self.options = dict(options or {})
        self.stage = f"{table}_stage"
        self.ledger = f"{table}_batches"

    def _connect(self, spark: SparkSession):
        jvm = spark.sparkContext._jvm
        if "driver" in self.options:
            jvm.java.lang.Class.forName(self.options["driver"])
        props = jvm.java.util.Properties()
        for k in ("user", "password"):
            if k in self.options:
                props.setProperty(k, self.options[k])
        return jvm.java.sql.DriverManager.getConnection(self.url, props)

    def _has_table(self, conn, name: str) -> bool:
        meta = conn.getMetaData()
        for candidate in (name, name.upper(), name.lower()):
            schema, _, table = candidate.rpartition(".")
            rs = meta.getTables(None, schema or None, table, None)
            found = rs.next()
            rs.close()
            if found:
                return True
        return False

    def create(self, spark: SparkSession, schema: str) -> None:
        """Create the table, and its schema, unless they exist."""
        folder, _, _ = self.table.rpartition(".")
        conn = self._connect(spark)
        try:
            if folder and not self._has_schema(conn, folder):
                conn.createStatement().executeUpdate(f"CREATE SCHEMA {folder}")
            if self._has_table(conn, self.table):
                return
        finally:
            conn.close()
        spark.createDataFrame([], schema).write.format("jdbc") \
            .options(url=self.url, dbtable=self.table, **self.options).mode("append").save()

    def _has_schema(self, conn, name: str) -> bool:
        found, names = conn.getMetaData().getSchemas(), set()
        while found.next():
            names.add(found.getString(1).lower())
        return name.strip('"').lower() in names

    def write(self, df: DataFrame, batch_id: int, query: str = "") -> None:
        spark = df.sparkSession
        source = f"{self.query}/{query}"
        opts = {"url": self.url, "dbtable": self.stage, **self.options}
        df.write.format("jdbc").options(**opts).option("truncate", "true").mode("overwrite").save()
        conn = self._connect(spark)
        try:
            conn.setAutoCommit(False)
            st = conn.createStatement()
            if not self._has_table(conn, self.ledger):
                st.executeUpdate(f"CREATE TABLE {self.ledger} (query_name VARCHAR(200), batch_id BIGINT)")
            if not self._has_table(conn, self.table):
                st.executeUpdate(f"CREATE TABLE {self.table} AS SELECT * FROM {self.stage} WITH NO DATA")
            check = conn.prepareStatement(
                f"SELECT COUNT(*) FROM {self.ledger} WHERE query_name = ? AND batch_id = ?")
            check.setString(1, source)
            check.setLong(2, batch_id)
            rs = check.executeQuery()
            rs.next()
            done = rs.getLong(1) > 0
            rs.close()
            if not done:
                st.executeUpdate(f"INSERT INTO {self.table} SELECT * FROM {self.stage}")
                mark = conn.prepareStatement(f"INSERT INTO {self.ledger} VALUES (?, ?)")
                mark.setString(1, source)
                mark.setLong(2, batch_id)
                mark.executeUpdate()
            conn.commit()
        except Exception:
            conn.rollback()
            raise
        finally:
            conn.close()

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.format("jdbc").options(url=self.url, dbtable=self.table, **self.options).load()

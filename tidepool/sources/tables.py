"""Catalog tables kept as Parquet folders below one warehouse root.

Every full rewrite goes to a new, never reused version folder, and the
catalog entry is pointed at it only after the write has committed, with one
ALTER TABLE ... SET LOCATION (partitioned tables included: their partitions
are found by listing the version folder).  Appends
add files to the current version, and partition replacement swaps the
folders of the partitions it rewrites.  A failed
write therefore leaves the previous version readable, and a reader that
resolved the old version keeps reading complete files.  Old versions are
left in place for the owner's retention policy to expire.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


_SETTINGS = threading.Lock()
#: How many tasks list a table's partition folders.  Spark's default is a task for each folder, up to 10,000 tasks.
_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
#: How many partitions' files a task writes at a time before it sorts the rest of its rows by partition.
_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


def _q(identifier: str) -> str:
    return ".".join(f"`{part}`" for part in identifier.split("."))


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def _lit(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class Warehouse:
    """Namespaces and tables of one lakehouse.

    ``root`` is a shared folder (any Hadoop file system URI).  Table names
    are ``namespace.table``; ``namespace_prefix`` is put in front of every
    namespace so that independent runs can share one session catalog.

    A table with a partition per source object has thousands of folders, and
    starting a task takes far longer than listing one.  So unless the session
    says otherwise, it lists folders with a few tasks per core from here on.
    """

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet",
                 namespace_prefix: str = ""):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt
        self.namespace_prefix = namespace_prefix
        self._written: dict[str, list[str]] = {}
        if spark.conf.get(_LISTING_TASKS, None) is None:
            spark.conf.set(_LISTING_TASKS, str(4 * spark.sparkContext.defaultParallelism))

    # ------------------------------------------------------------------ names
    def qualified(self, name: str) -> str:
        ns, table = name.split(".")
        return f"{self.namespace_prefix}{ns}.{table}"

    def _table_folder(self, name: str) -> str:
        ns, table = name.split(".")
        return f"{self.root}/{ns}/{table}"

    def new_version_path(self, name: str) -> str:
        return f"{self._table_folder(name)}/v-{uuid.uuid4().hex}"

    # --------------------------------------------------------------- catalog
    def create_namespace(self, ns: str) -> None:
        """CREATE SCHEMA IF NOT EXISTS with a location below the root."""
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {_q(self.namespace_prefix + ns)} "
                       f"LOCATION {_lit(self.root + '/' + ns)}")

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.qualified(name))

    def location(self, name: str) -> str:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {_q(self.qualified(name))}").collect()
        for r in rows:
            if r.col_name == "Location":
                return r.data_type
        raise ValueError(f"table {name} has no location")

    def schema(self, name: str) -> T.StructType:
        """The table's declared columns."""
        return self.table(name).schema

    def widen(self, name: str, schema: T.StructType) -> None:
        """Declare further nested fields of a table; rows stored without them have NULL there."""
        if schema != self.schema(name):
            path, parts = self.location(name), self.partition_columns(name)
            self.spark.sql(f"DROP TABLE {_q(self.qualified(name))}")     # its files stay: they are at a location of their own
            self._create(name, schema, parts, path)

    def partition_columns(self, name: str) -> list[str]:
        return [c.name for c in self.spark.catalog.listColumns(self.qualified(name)) if c.isPartition]

    def create_table(self, name: str, schema: str | T.StructType,
                     partition_by: Sequence[str] = ()) -> bool:
        """CREATE TABLE IF NOT EXISTS with typed columns; True if it was created."""
        self.create_namespace(name.split(".")[0])
        if self.exists(name):
            return False
        self._create(name, schema, partition_by, self.new_version_path(name), if_not_exists=True)
        return True

    def register(self, name: str, path: str, schema: T.StructType,
                 partition_by: Sequence[str] = ()) -> None:
        """Name a folder written by someone else (e.g. a streaming file sink), if not yet named.

        A streaming sink's folder is read through its commit log, so the
        table shows only the files of committed batches.
        """
        self.create_namespace(name.split(".")[0])
        if not self.exists(name):
            self._create(name, schema, partition_by, path, if_not_exists=True)

    def table(self, name: str) -> DataFrame:
        """SELECT * by catalog name.

        Every change made through this class is a Spark command that drops
        cached listings itself; call refresh() after files changed otherwise.
        """
        return self.spark.table(self.qualified(name))

    def refresh(self, name: str) -> None:
        """Forget cached file listings of a table whose files changed outside Spark."""
        self.spark.catalog.refreshTable(self.qualified(name))

    def read_path(self, path: str, schema: T.StructType | None = None) -> DataFrame:
        """Read one stored version folder (immutable once written)."""
        reader = self.spark.read.format(self.fmt)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.load(path)

    # ---------------------------------------------------------------- writes
    def append(self, df: DataFrame, name: str) -> None:
        """INSERT INTO ... BY NAME: add rows, keeping duplicates."""
        view = f"tidepool_append_{uuid.uuid4().hex}"
        df.createOrReplaceTempView(view)
        try:
            self.spark.sql(f"INSERT INTO {_q(self.qualified(name))} BY NAME SELECT * FROM {_q(view)}")
        finally:
            self.spark.catalog.dropTempView(view)

    def replace_partitions(self, df: DataFrame, name: str) -> None:
        """Replace only the partitions that ``df`` has rows for; keep all others.

        Spark stages the new files and swaps partition folders at commit, so
        a failed run keeps the previous rows of every partition.
        """
        cols = [f.name for f in self.schema(name).fields]
        key = "spark.sql.sources.partitionOverwriteMode"
        # The writing frame may belong to another session (e.g. a streaming batch's).
        session = df.sparkSession
        before = session.conf.get(key)
        session.conf.set(key, "dynamic")
        session.catalog.refreshTable(self.qualified(name))
        try:
            df.select(*cols).write.mode("overwrite").insertInto(self.qualified(name))
        finally:
            session.conf.set(key, before)
        self.refresh(name)

    def overwrite(self, df: DataFrame, name: str, partition_by: Sequence[str] | None = None,
                  sort_within: Sequence[str] = (), keep_definition: bool = True,
                  validate=None, cluster: bool = True) -> DataFrame:
        """Replace all rows of a table, creating it if absent; returns a frame over the stored version.

        See ``prepare``, whose new version is put in place at once.
        """
        stored, publish = self.prepare(df, name, partition_by, sort_within, keep_definition, validate, cluster)
        publish()
        return stored

    def prepare(self, df: DataFrame, name: str, partition_by: Sequence[str] | None = None,
                sort_within: Sequence[str] = (), keep_definition: bool = True,
                validate=None, cluster: bool = True) -> tuple[DataFrame, Callable[[], None]]:
        """Write a new version of a table; return a frame over it and the function that puts it in place.

        With ``keep_definition`` an existing table keeps its columns (matched
        by name and cast) and partitioning; otherwise the frame redefines it.
        The write lands in a new version folder; only after it has committed
        (and ``validate``, if given, accepted the written rows) is the catalog
        entry to be moved, so a failure leaves the old table whole.  Several
        tables that belong together are prepared first and then moved.
        """
        self.create_namespace(name.split(".")[0])
        existing = self.exists(name)
        if existing and keep_definition:
            target = self.schema(name)
            part_cols = self.partition_columns(name) if partition_by is None else list(partition_by)
            df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in target.fields])
        else:
            part_cols = list(partition_by or [])
        path = self.new_version_path(name)
        out = df
        if part_cols and cluster:
            # One writer per partition value: one file per partition, not one per task.
            out = out.repartition(*part_cols)
        if sort_within:
            out = out.sortWithinPartitions(*sort_within)
        writer = out.write.format(self.fmt).mode("errorifexists")
        if part_cols:
            writer = writer.partitionBy(*part_cols)
        writer.save(path)
        self._written.setdefault(name, []).append(path)
        stored_schema = T.StructType([f for f in df.schema.fields if f.name not in part_cols]
                                     + [df.schema[c] for c in part_cols])
        stored = self.read_path(path, stored_schema)
        if validate is not None:
            validate(stored)
        return stored, lambda: self._point(name, path, part_cols, existing, stored_schema)

    def overwrite_split(self, df: DataFrame, split_col: str, tables: dict[str, str]) -> dict[str, DataFrame]:
        """Replace several tables in one write, one table per value of ``split_col``.

        The frame is written once, partitioned by ``split_col``, and each
        table is pointed at its value's folder, so the input is computed
        and stored a single time.  Returns a frame over each stored table.
        A task keeps a file open for each table, so it needn't sort its rows,
        texts included, by table first.
        """
        for name in tables.values():
            self.create_namespace(name.split(".")[0])
        path = self.new_version_path("_split." + "_".join(sorted(v.split(".")[1] for v in tables.values())))
        session = df.sparkSession
        with _SETTINGS:
            before = session.conf.get(_OPEN_FILES)
            session.conf.set(_OPEN_FILES, str(max(int(before), len(tables))))
            try:
                df.write.format(self.fmt).mode("errorifexists").partitionBy(split_col).save(path)
            finally:
                session.conf.set(_OPEN_FILES, before)
        schema = T.StructType([f for f in df.schema.fields if f.name != split_col])
        out = {}
        for value, name in tables.items():
            folder = f"{path}/{split_col}={value}"
            existing = self.exists(name)
            if existing:
                self.spark.sql(f"DROP TABLE {_q(self.qualified(name))}")
            self.spark.sql(f"CREATE TABLE {_q(self.qualified(name))} ({schema.toDDL()}) "
                           f"USING {self.fmt} LOCATION {_lit(folder)}")
            out[name] = self.table(name)
        return out

    def remove_old_versions(self, name: str) -> None:
        """Delete the files of replaced versions that this warehouse object wrote; older ones are their owner's to expire."""
        spark, current = self.spark, self.location(name).rstrip("/")
        for path in self._written.get(name, []):
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            if not current.endswith(path.split("/")[-1]):
                folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)

    def _create(self, name: str, schema: T.StructType | str, part_cols: Sequence[str],
                path: str, if_not_exists: bool = False) -> None:
        """CREATE TABLE over a folder.  Partitions are found by listing the
        folder rather than kept in the catalog, so that moving the table to a
        new version is one ALTER TABLE ... SET LOCATION."""
        ddl = schema if isinstance(schema, str) else schema.toDDL()
        parts = f" PARTITIONED BY ({', '.join(_q(c) for c in part_cols)})" if part_cols else ""
        guard = "IF NOT EXISTS " if if_not_exists else ""
        create = f"CREATE TABLE {guard}{_q(self.qualified(name))} ({ddl}) USING {self.fmt}{parts} LOCATION {_lit(path)}"
        if not part_cols:
            self.spark.sql(create)
            return
        key = "spark.sql.hive.manageFilesourcePartitions"
        with _SETTINGS:     # one thread at a time changes the setting, so each puts back the user's
            before = self.spark.conf.get(key)
            self.spark.conf.set(key, "false")
            try:
                self.spark.sql(create)
            finally:
                self.spark.conf.set(key, before)

    def _tracks_partitions(self, name: str) -> bool:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {_q(self.qualified(name))}").collect()
        return any(r.col_name == "Partition Provider" and r.data_type == "Catalog" for r in rows)

    def _point(self, name: str, path: str, part_cols: Sequence[str], existing: bool,
               schema: T.StructType) -> None:
        """Make the table read the version at ``path``.

        When columns and partitioning are unchanged this is a single catalog
        update, so readers see the old version or the new one, never neither.
        A changed definition needs the entry made anew.
        """
        qname = _q(self.qualified(name))
        if existing:
            cols = self.spark.catalog.listColumns(self.qualified(name))
            same = ([c.name for c in cols if c.isPartition] == list(part_cols)
                    and [(c.name, c.dataType) for c in cols] == _shape(schema)
                    and not self._tracks_partitions(name))
            if same:
                # The command also drops cached file listings of the table.
                self.spark.sql(f"ALTER TABLE {qname} SET LOCATION {_lit(path)}")
                return
            self.spark.sql(f"DROP TABLE {qname}")
        self._create(name, schema, part_cols, path)

    def compact(self, name: str, files: int | None = None) -> DataFrame:
        """Rewrite a table into fewer, larger files without changing its rows.

        A partitioned table gets one file per partition, an unpartitioned one
        ``files`` files (default: as many as Spark's shuffle would make).  The
        rewrite is a new version; the row count is checked on the written
        files before the table is switched to them.
        """
        current = self.table(name)
        before = current.count()
        part_cols = self.partition_columns(name)
        data = current if part_cols or files is None else current.repartition(files)

        def same_rows(stored: DataFrame) -> None:
            after = stored.count()
            if after != before:
                raise RuntimeError(f"compaction of {name} wrote {after} rows, expected {before}")

        return self.overwrite(data, name, partition_by=part_cols, keep_definition=True,
                              validate=same_rows)

    # ------------------------------------------------------------ inspection
    def data_files(self, name: str, stat_cols: Sequence[str] = ()) -> DataFrame:
        """One row per non-empty data file: path, size, rows and column bounds."""
        return file_stats(self.table(name), stat_cols)


def _bounds_by_file(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(file_path, file_size_bytes, num_rows, min_*, max_*): a row for each file in each batch that a task reads."""
    names = ["file_path", "file_size_bytes", "num_rows", *(f"{end}_{c}" for c in columns for end in ("min", "max"))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in pc.unique(batch.column("file_path")):
                rows = batch.filter(pc.equal(batch.column("file_path"), path))
                found = [pa.array([path], batch.schema.field("file_path").type), rows.column("file_size_bytes")[:1], pa.array([rows.num_rows], pa.int64())]
                for c in columns:
                    ends = pc.min_max(rows.column(c))
                    found += [pa.array([ends[end].as_py()], rows.schema.field(c).type) for end in ("min", "max")]
                yield pa.RecordBatch.from_arrays(found, names)

    fields = [df.schema["file_path"], df.schema["file_size_bytes"], T.StructField("num_rows", T.LongType())]
    fields += [T.StructField(f"{end}_{c}", df.schema[c].dataType) for c in columns for end in ("min", "max")]
    return df.select("file_path", "file_size_bytes", *columns).mapInArrow(run, T.StructType(fields))


def file_stats(df: DataFrame, stat_cols: Sequence[str] = ()) -> DataFrame:
    """Per data file of a file-based frame: size, row count and min/max of columns.

    One grouped aggregation over the hidden file metadata columns; files with
    no rows do not appear.  Spark would sort all rows of a task for the bounds
    of texts, so these are first taken batch by batch.
    """
    rows = df.select("*", F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_size").alias("file_size_bytes"))
    texts = any(isinstance(df.schema[c].dataType, T.StringType) for c in stat_cols)
    if texts:
        rows = _bounds_by_file(rows, stat_cols)
    aggs = [F.sum("num_rows").alias("num_rows") if texts else F.count(F.lit(1)).alias("num_rows")]
    for c in stat_cols:
        aggs += [F.min(f"min_{c}" if texts else c).alias(f"min_{c}"), F.max(f"max_{c}" if texts else c).alias(f"max_{c}")]
    return rows.groupBy("file_path", "file_size_bytes").agg(*aggs)

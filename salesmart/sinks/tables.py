"""A folder of Parquet tables addressed by name: the warehouse the layers write to.

Each table lives at ``<root>/<name>``. Its declared schema is kept beside the
data in ``<root>/_schemas/<name>.json`` so that a read returns the columns in
their written order and types (partition columns included) without inference.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class SchemaMismatch(ValueError):
    """A write would change the columns or types of an existing table."""


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _hadoop_fs(spark, path)
    return fs.exists(jpath)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, jpath = _hadoop_fs(spark, path)
    return fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file through the cluster's file system (overwriting)."""
    fs, jpath = _hadoop_fs(spark, path)
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, jpath = _hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return None
    stream = fs.open(jpath)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def list_files(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Data files under a folder, recursively: (path, length, modification time ms)."""
    fs, jpath = _hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return []
    found = []
    it = fs.listFiles(jpath, True)
    while it.hasNext():
        status = it.next()
        name = status.getPath().getName()
        if name.startswith("_") or name.startswith("."):
            continue
        found.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return found


class TableStore:
    """Named Parquet tables under one root folder.

    With a ``database``, each table is also an external table of that name in Spark's
    catalog, for ``spark.table`` and SQL.
    """

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _schema_path(self, name: str) -> str:
        return f"{self.root}/_schemas/{name}.json"

    def exists(self, name: str) -> bool:
        return read_text(self.spark, self._schema_path(name)) is not None

    def schema(self, name: str) -> T.StructType | None:
        text = read_text(self.spark, self._schema_path(name))
        return T.StructType.fromJson(json.loads(text)) if text else None

    def read(self, name: str) -> DataFrame:
        """Read a stored table, columns in written order."""
        schema = self.schema(name)
        if schema is None:
            raise FileNotFoundError(f"table {name} does not exist under {self.root}")
        df = self.spark.read.schema(schema).parquet(self.path(name))
        return df.select(*[F.col(f"`{c}`") for c in schema.fieldNames()])

    def _record_schema(self, name: str, schema: T.StructType) -> None:
        write_text(self.spark, self._schema_path(name), schema.json())
        if self.database:
            self._catalog(name, schema)

    def _catalog(self, name: str, schema: T.StructType) -> None:
        """Enter a table in the catalog again; its files stay where they are."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.root}'")
        table = f"`{self.database}`.`{name}`"
        if self.spark.catalog.tableExists(table):
            if self.spark.catalog.getTable(table).tableType != "EXTERNAL":
                raise ValueError(f"{table} is not a table of this warehouse")
            self.spark.sql(f"DROP TABLE {table}")
        self.spark.catalog.createTable(table, path=self.path(name), source="parquet", schema=schema)

    def _writer(self, df: DataFrame, mode: str, partition_by=None):
        writer = df.write.mode(mode).format("parquet")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        return writer

    def overwrite(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Replace a table's rows, keeping its schema: a run whose columns or types differ is rejected."""
        existing = self.schema(name)
        if existing is not None and not _same_columns(existing, df.schema):
            raise SchemaMismatch(
                f"{name}: existing columns {_describe(existing)} differ from {_describe(df.schema)}"
            )
        return self.replace(name, df, partition_by)

    def replace(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Replace a table's rows and schema."""
        self._writer(df, "overwrite", partition_by).save(self.path(name))
        self._record_schema(name, df.schema)
        return self.read(name)

    def overwrite_partitions(self, name: str, df: DataFrame, partition_by: list[str]) -> DataFrame:
        """Rewrite only the partitions present in ``df``; other partitions' files stay untouched."""
        existing = self.schema(name)
        if existing is not None and not _same_columns(existing, df.schema):
            raise SchemaMismatch(f"{name}: partition refresh must keep the table's columns")
        (
            self._writer(df, "overwrite", partition_by)
            .option("partitionOverwriteMode", "dynamic")
            .save(self.path(name))
        )
        self._record_schema(name, df.schema)
        return self.read(name)

    def empty_partition(self, name: str, partition_col: str, value) -> None:
        """Overwrite one partition, if the table has it, with no rows."""
        folder = f"{self.path(name)}/{partition_col}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}"
        if path_exists(self.spark, folder):
            columns = T.StructType([f for f in self.schema(name).fields if f.name != partition_col])
            self.spark.createDataFrame([], columns).write.mode("overwrite").parquet(folder)

    def append(self, name: str, df: DataFrame, evolve: bool = False) -> DataFrame:
        """Append rows. With ``evolve``, columns new in ``df`` are added to the table
        (existing rows read them as NULL) and columns missing from ``df`` are
        written as NULL; a column whose type changes is rejected either way."""
        existing = self.schema(name)
        if existing is None:
            self._writer(df, "append").save(self.path(name))
            self._record_schema(name, df.schema)
            return self.read(name)
        old = {f.name: f.dataType for f in existing.fields}
        for field in df.schema.fields:
            if field.name in old and old[field.name] != field.dataType:
                raise SchemaMismatch(
                    f"{name}.{field.name}: type {field.dataType.simpleString()} "
                    f"differs from {old[field.name].simpleString()}"
                )
        added = [f for f in df.schema.fields if f.name not in old]
        if added and not evolve:
            raise SchemaMismatch(f"{name}: new columns {[f.name for f in added]} need evolve=True")
        merged = T.StructType(list(existing.fields) + added)
        aligned = df.select(
            *[
                (F.col(f"`{f.name}`") if f.name in df.columns else F.lit(None).cast(f.dataType)).alias(f.name)
                for f in merged.fields
            ]
        )
        self._writer(aligned, "append").save(self.path(name))
        self._record_schema(name, merged)
        return self.read(name)

    def files(self, name: str) -> list[tuple[str, int, int]]:
        return list_files(self.spark, self.path(name))


def _same_columns(a: T.StructType, b: T.StructType) -> bool:
    return [(f.name, f.dataType) for f in a.fields] == [(f.name, f.dataType) for f in b.fields]


def _describe(schema: T.StructType) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)

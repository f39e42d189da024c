"""File sources: landed Parquet folders, JSON order files, product CSV, stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.sources import schemas


def landed_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw input (``order_rows``, ``customer_rows``...) from a folder of Parquet files.

    The declared schema is applied, so the scan reads only the declared columns
    and later layers never see a drifted type.
    """
    schema = schemas.LANDED[name]
    return spark.read.schema(schema).parquet(landed_path(folder, name))


def relative_path(path_col, root: str | None):
    """File path column made relative to ``root`` (a prefix ending in ``/``)."""
    if not root:
        return path_col
    prefix = root if root.endswith("/") else root + "/"
    if "://" not in prefix:
        prefix = "file:" + prefix if prefix.startswith("/") else prefix
    return F.when(path_col.startswith(prefix), F.substring(path_col, len(prefix) + 1, 1 << 30)).otherwise(path_col)


def read_json_files(
    spark: SparkSession,
    path: str | list[str],
    schema: T.StructType,
    multi_line: bool = False,
    root: str | None = None,
    file_column: str | None = "source_file",
) -> DataFrame:
    """Read JSON files, or every JSON file under a folder at any depth, with a declared schema (no inference pass).

    JSON Lines is the default, which Spark splits across tasks; set
    ``multi_line`` for files that hold one document (an array of records),
    which is read one task per file. When ``file_column`` is given and the
    schema lacks it, each row gets the path of its file, relative to ``root``.
    """
    reader = (
        spark.read.schema(schema)
        .option("multiLine", multi_line)
        .option("mode", "PERMISSIVE")
        .option("recursiveFileLookup", True)
    )
    df = reader.json(path)
    if file_column and file_column not in schema.fieldNames():
        df = df.withColumn(file_column, relative_path(F.col("_metadata.file_path"), root))
    return df


def read_csv_file(
    spark: SparkSession,
    path: str | list[str],
    schema: T.StructType,
    header: bool = True,
    **options,
) -> DataFrame:
    """Read CSV with a header row and a declared schema.

    Quotes follow RFC 4180: a doubled quote inside a quoted field is a literal
    quote, and quoted fields may hold commas and newlines. Header names are
    matched to the schema by position.
    """
    reader = (
        spark.read.schema(schema)
        .option("header", header)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("enforceSchema", True)
    )
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.csv(path)


def read_path(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a stored table by its storage path."""
    return spark.read.format(fmt).load(path)

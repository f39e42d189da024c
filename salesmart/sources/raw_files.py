"""Raw source files whose columns are found by header name: JSON documents, CSV files and workbooks.

Headers such as ``Order ID`` or ``Sub-Category`` name the declared columns in any
order, and the order may differ between files. Each reader returns the rows and the
files it rejects, as ``(source_file, reason)``; a rejected file adds no row.

With ``open_schema`` the columns may differ too. A file may lack any declared column but
the first, which is then NULL in its rows, and columns that no schema declares are kept
behind the declared ones. Their types come from the values of all files, merged by one
aggregation: whole and decimal numbers become ``double``, other mixtures text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.functions import dates
from salesmart.functions._cols import as_col
from salesmart.sources.files import relative_path
from salesmart.sources.workbooks import read_xlsx_cells

# Stands for quoted empty text while a CSV file is read, which tells it from NULL; a private-use character.
QUOTED_EMPTY = "\ue000"
NO_HEADER = "no header row with all needed columns"
# Columns that silver and gold add or take from another table.
LATER_NAMES = {"ingestion_timestamp", "processing_timestamp", "order_date_clean", "year", "customer_name", "country", "category", "sub_category", "product_state"}


def field_name(header) -> Column:
    """Declared name of a raw header: ``Sub-Category`` and `` sub category`` give ``sub_category``."""
    return F.regexp_replace(F.lower(F.trim(as_col(header))), r"[^a-z0-9]+", "_")


def _cast(values: dict[str, Column], schema: T.StructType, file: Column) -> list[Column]:
    """The declared columns from text; rows without a ``source_file`` of their own get the file's path."""
    texts = {"source_file": file} | values
    return [texts[f.name].try_cast(f.dataType).alias(f.name) for f in schema.fields]


def _rejected(files: DataFrame, reason: str) -> DataFrame:
    return files.select(F.col("_file").alias("source_file"), F.lit(reason).alias("reason"))


def _with_columns(schema: T.StructType, found: dict[str, T.DataType]) -> T.StructType:
    """``schema`` with columns behind it that it doesn't declare; names that later layers add get a prefix."""
    new = [T.StructField(f"landed_{n}" if n in LATER_NAMES else n, kind, metadata={"header": n})
           for n, kind in sorted(found.items()) if n and n not in schema.fieldNames()]
    return T.StructType([*schema.fields, *new])


def _header(field: T.StructField) -> str:
    return (field.metadata or {}).get("header", field.name)


def _merged_type(kind: str) -> T.DataType:
    """The column type for the merged type of a field's JSON values."""
    return {"BIGINT": T.LongType(), "BOOLEAN": T.BooleanType(), "DOUBLE": T.DoubleType(), "DECIMAL": T.DoubleType()}.get(kind.split("(")[0], T.StringType())


def read_json_documents(spark: SparkSession, path: str, schema: T.StructType, root: str | None = None, open_schema: bool = False) -> tuple[DataFrame, DataFrame]:
    """Files that each hold one JSON array of records. Absent keys are NULL; a file that is no whole array is rejected."""
    files = spark.read.option("recursiveFileLookup", True).text(path, wholetext=True)
    ends = F.rtrim(F.regexp_replace(F.substring("value", -64, 64), r"\s+", " ")).endswith("]")
    if open_schema:
        values = files.where(ends).select(F.explode(F.from_json("value", "array<map<string,variant>>")).alias("r")).select(F.explode("r").alias("key", "value"))
        values = values.select(field_name("key").alias("name"), "value").where(~F.col("name").isin(schema.fieldNames()))
        # One row for each new column.
        kinds = values.groupBy("name").agg(F.schema_of_variant_agg("value").alias("kind")).collect()
        schema = _with_columns(schema, {r["name"]: _merged_type(r["kind"]) for r in kinds})
    file, parsed = relative_path(F.col("_metadata.file_path"), root).alias("_file"), F.from_json("value", "array<map<string,string>>")
    # Not filtered by what is parsed, as each such filter would parse the file once more.
    records = files.select(file, F.explode(F.when(ends, parsed)).alias("_record")).where("_record IS NOT NULL")
    named = records.select("_file", F.transform_keys("_record", lambda k, v: field_name(k)).alias("_record"))
    values = {f.name: F.try_element_at("_record", F.lit(_header(f))) for f in schema.fields}
    # A bare NaN keeps quotes around it as text.
    values |= {f.name: F.btrim(values[f.name], F.lit('"')) for f in schema.fields if isinstance(f.dataType, T.DoubleType)}
    if "source_file" in values:
        values["source_file"] = F.when(F.map_contains_key("_record", "source_file"), values["source_file"]).otherwise(F.col("_file"))
    return named.select(*_cast(values, schema, F.col("_file"))), _rejected(files.where(~F.coalesce(ends & parsed.isNotNull(), F.lit(False))).select(file), "not a whole JSON array of records")


def _csv_headers(reader, path: str, root: str | None) -> tuple[DataFrame, int]:
    """``(_file, _header, _fields)``: the cells of each file's first record and the columns they name; and the largest width.

    A record that is wider than the schema is kept whole, so the files are read once as one
    column, and each file's first record then tells its width.
    """
    one = reader.schema("_c0 string, _record string").options(columnNameOfCorruptRecord="_record", columnPruning=False).csv(path)
    rows = one.select(relative_path(F.col("_metadata.file_path"), root).alias("_file"), F.coalesce("_record", "_c0").alias("_text"), F.monotonically_increasing_id().alias("_at"))
    first = rows.groupBy("_file").agg(F.min_by("_text", "_at").alias("_text")).checkpoint()
    width = first.agg(F.max(F.size(F.split("_text", ",")))).first()[0] or 1
    cells = F.from_csv("_text", ", ".join(f"_c{i} string" for i in range(width)), {"quote": '"', "escape": '"', "mode": "PERMISSIVE"})
    split = first.select("_file", cells.alias("_cells")).select("_file", F.array(*[F.col(f"_cells._c{i}") for i in range(width)]).alias("_header"))
    return split.withColumn("_fields", F.transform("_header", field_name)).checkpoint(), width


def read_csv_by_header(spark: SparkSession, path: str, schema: T.StructType, root: str | None = None, open_schema: bool = False) -> tuple[DataFrame, DataFrame]:
    """CSV files (RFC 4180) with a header row each, of any width. A file whose header lacks a needed column is rejected.

    Unquoted empty values are NULL and quoted ones empty text. New columns are text.
    """
    reader = lambda: spark.read.options(quote='"', escape='"', multiLine=True, recursiveFileLookup=True, emptyValue=QUOTED_EMPTY)
    headers, width = _csv_headers(reader(), path, root)
    needed = [f.name for f in schema.fields if f.name != "source_file"][:1 if open_schema else None]
    complete = headers.where(F.size(F.array_except(F.array(*map(F.lit, needed)), F.col("_fields"))) == 0)
    if open_schema:
        names = complete.select(F.explode("_fields").alias("name")).where("name IS NOT NULL").distinct().collect()
        schema = _with_columns(schema, {r["name"]: T.StringType() for r in names})
    cells = reader().schema(T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(width)])).csv(path)
    rows = cells.select(relative_path(F.col("_metadata.file_path"), root).alias("_file"), F.transform(F.array(*cells.columns), lambda c: F.when(c == QUOTED_EMPTY, "").otherwise(c)).alias("_cells"))
    same = F.forall(F.zip_with("_cells", "_header", lambda a, b: F.coalesce(a, F.lit("")) == F.coalesce(b, F.lit(""))), lambda equal: equal)
    named = rows.join(complete, "_file").where(~same)
    values = {f.name: F.get("_cells", F.array_position("_fields", F.lit(_header(f))).cast("int") - 1) for f in schema.fields}
    if "source_file" in values:
        values["source_file"] = F.when(F.array_contains("_fields", "source_file"), values["source_file"]).otherwise(F.col("_file"))
    missing = headers.join(complete, "_file", "left_anti")
    return named.select(*_cast(values, schema, F.col("_file"))), _rejected(missing, NO_HEADER)


def read_workbook_rows(spark: SparkSession, path: str, schema: T.StructType, root: str | None = None, open_schema: bool = False) -> tuple[DataFrame, DataFrame]:
    """The first sheet of each ``.xlsx`` file under ``path``, with its headers in row 1.

    Dates may be ISO text or day serials, which count in the session time zone.
    A workbook whose header lacks a needed column is rejected.
    """
    cells = read_xlsx_cells(spark, path, root=root).withColumnRenamed("workbook_path", "_file").checkpoint()
    headers = cells.where("row_no = 1").select("_file", "col_no", field_name("value").alias("_field"))
    needed = [f.name for f in schema.fields if f.name != "source_file"][:1 if open_schema else None]
    found = headers.groupBy("_file").agg(F.collect_set("_field").alias("_fields"))
    complete = found.where(F.size(F.array_except(F.array(*map(F.lit, needed)), F.col("_fields"))) == 0)
    values = cells.where("row_no > 1 AND cell_type != 'e'").join(headers, ["_file", "col_no"])
    if open_schema:
        kinds = values.join(complete, "_file").groupBy("_field").agg(F.collect_set("cell_type").alias("kinds")).collect()
        schema = _with_columns(schema, {r["_field"]: {"n": T.DoubleType(), "b": T.BooleanType()}.get("".join(r["kinds"]), T.StringType()) for r in kinds})
    moments = [f.name for f in schema.fields if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType, T.DateType))]
    serial = F.when(F.col("cell_type") == "n", F.col("value").try_cast("double"))
    value = F.when(F.col("_field").isin(moments) & dates.is_serial(serial), dates.serial_to_timestamp(serial, F.col("date_1904")).cast("string"))
    named = values.withColumn("value", F.coalesce(value, "value"))
    picks = [F.max(F.when(F.col("_field") == _header(f), F.col("value"))).alias(f.name) for f in schema.fields]
    rows = named.groupBy("_file", "row_no").agg(*picks).join(complete, "_file")
    values = {n: F.col(n) for n in schema.fieldNames()}
    if "source_file" in values:
        values["source_file"] = F.when(F.array_contains("_fields", "source_file"), F.col("source_file")).otherwise(F.col("_file"))
    missing = cells.select("_file").distinct().join(complete, "_file", "left_anti")
    return rows.select(*_cast(values, schema, F.col("_file"))), _rejected(missing, NO_HEADER)


READERS = {"json_documents": read_json_documents, "csv": read_csv_by_header, "xlsx": read_workbook_rows}

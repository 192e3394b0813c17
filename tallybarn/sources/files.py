"""Read landed files into DataFrames with the schemas of the landed tables.

Attributes missing from a file's content are encoded in its path as ``name=value`` partition directories, so filters
on tenant, entity or date prune whole partitions::

    txn_documents/tenant=ARV/entity=Bill/*.json                   an array of documents
    entity_pages/tenant=ARV/entity=Item/pulled_on=2026-03-10/<page_id>.json
    report_files/tenant=ARV/report=PL/report_date=2026-01-01/<file_id>.json
    timesheet_pulls/tenant=HighRange/pulled_on=2026-03-09/<page_id>.json    the time tracker's response
    master_responses/tenant=ARV/entity=Item/pulled_on=2026-03-10/<page_id>.json    either system's response
    load_exports/*.csv
    budget_rows/budgets_2026.csv
    input_sheets/<sheet>.csv
    <any other table>/*.csv                                       with the table's column names as the header

A file's ID or name may also be a partition directory, as produced by Spark's writer: ``page_id=7/part-0.txt``
or ``file_name=loads.csv/part-0.txt``. For exports, ``landed_at=<epoch microseconds>`` overrides the modification time.
It can be a directory or, to avoid one directory per export, a file name prefix: ``landed_at=17,loads.csv``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tallybarn.functions.dates import FISCAL_MONTHS
from tallybarn.functions.text import blank_to_null
from tallybarn.operators.joins import join_dimension
from tallybarn.operators.lineage import materialize
from tallybarn.operators.schema import empty_table, require_columns
from tallybarn.sources import crowded
from tallybarn.sources.responses import damaged_time_responses, parse_timesheet_rows
from tallybarn.sources.schemas import TABLE_SCHEMAS
from tallybarn.sources.sheets import get_cell_by_header
from tallybarn.storage import Storage

# The CSV header for each budget column, in both the yearly sheets and the legacy long-format file.
BUDGET_HEADINGS = {
    "sheet_pillar": "Pillar",
    "currency": "Currency",
    "location_name": "Location",
    "sheet_category": "Category",
    "account_label": "Account",
    **{month.lower(): month for month in FISCAL_MONTHS},
    "acc_num": "AccNum",
    "fiscal_year": "FiscalYear",
    "month_name": "Month",
    "amount_cad": "AmountCAD",
}
_LANDED_AT_PATTERN = r"\Alanded_at=([^,]*),"
_NUMBERED_FILE_GLOBS = ("[0-9]*.json", "part-*")
_CSV_FILE_GLOBS = ("*.csv", "part-*")
_CSV_READ_OPTIONS = {
    "pathGlobFilter": f"{{{','.join(_CSV_FILE_GLOBS)}}}",
    "recursiveFileLookup": True,
}


def read_files(
    spark: SparkSession, folder: str, table: str, keep_others: bool = False
) -> DataFrame:
    """Read the files in ``folder`` as the given landed table; ``keep_others`` retains a CSV table's extra columns."""
    readers = {
        "txn_documents": read_documents,
        "entity_pages": read_pages,
        "report_files": read_reports,
        "timesheet_pulls": read_timesheet_pulls,
        "load_exports": read_exports,
        "budget_rows": read_budgets,
        "input_sheets": read_sheets,
    }
    if table in readers:
        return readers[table](spark, folder)
    return read_typed_csv(spark, folder, TABLE_SCHEMAS[table], keep_others)


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read all tenants' documents with the declared schema, so missing fields are null.

    Missing or empty files produce no rows. A malformed file fails the read, to avoid silently dropping documents.
    """
    schema = StructType.fromDDL(TABLE_SCHEMAS["txn_documents"])
    reader = spark.read.schema(schema).options(
        multiLine=True, mode="FAILFAST", pathGlobFilter="{*.json,part-*}"
    )
    return reader.json(folder).select(*schema.names)


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read pages of master records, one row per file."""
    return _read_numbered_files(
        spark, folder, "page_id", "tenant string, entity string, pulled_on date"
    )


def read_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Read report slices, one row per file."""
    return _read_numbered_files(
        spark, folder, "file_id", "tenant string, report string, report_date date"
    )


def read_time_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Read the time tracker's responses, one row per file."""
    return _read_numbered_files(
        spark, folder, "page_id", "tenant string, pulled_on date"
    )


def read_timesheet_pulls(spark: SparkSession, folder: str) -> DataFrame:
    """Read all time tracker responses and parse the valid pulls with :func:`sound_pulls`."""
    return sound_pulls(read_time_responses(spark, folder))


def sound_pulls(responses: DataFrame) -> DataFrame:
    """Return the timesheet entries from pulls that have no malformed responses.

    A pull overwrites whole weeks, so loading one with a missing page would delete that page's hours.
    """
    invalid_pulls = materialize(
        damaged_time_responses(responses).select("tenant", "pulled_on")
    )
    return parse_timesheet_rows(
        join_dimension(responses, invalid_pulls, invalid_pulls.columns, "left_anti")
    )


def _read_numbered_files(
    spark: SparkSession, folder: str, id_column: str, partition_ddl: str
) -> DataFrame:
    partition_schema = StructType.fromDDL(partition_ddl)
    file_id = F.coalesce(
        _extract_folder_value(id_column),
        F.substring_index("_metadata.file_name", ".", 1),
    ).cast("bigint")
    if (listing := crowded.list_files(spark, folder, _NUMBERED_FILE_GLOBS)) is not None:
        files = crowded.read_whole_texts(listing)
        return files.select(
            file_id.alias(id_column),
            *map(_parse_partition_value, partition_schema),
            F.col("value").alias("body"),
        )
    if not Storage(spark, folder).has_files(folder):
        return empty_table(spark, f"{id_column} bigint, {partition_ddl}, body string")

    def read(reader: DataFrameReader) -> DataFrame:
        typed_reader = reader.schema(f"body string, {partition_ddl}")
        files = typed_reader.text(
            folder,
            wholetext=True,
            pathGlobFilter=f"{{{','.join(_NUMBERED_FILE_GLOBS)}}}",
        )
        return files.select(file_id.alias(id_column), *partition_schema.names, "body")

    return crowded.read_with_file_packing(spark, read)


def _parse_partition_value(field: StructField) -> Column:
    """Parse a partition column from the path as Spark's file source does, treating invalid percent escapes literally."""
    raw_value = _percent_decode(
        F.regexp_extract("_metadata.file_path", f".*/(?i:{field.name})=([^/]*)/", 1)
    )
    value = F.coalesce(
        F.try_url_decode(F.replace(raw_value, F.lit("+"), F.lit("%2B"))), raw_value
    )
    return (
        F.when(~raw_value.isin("", "__HIVE_DEFAULT_PARTITION__"), value)
        .cast(field.dataType)
        .alias(field.name)
    )


def _percent_decode(text: Column | str) -> Column:
    """Decode a percent-encoded URI or directory name, preserving plus signs."""
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def _extract_folder_value(name: str) -> Column:
    return _percent_decode(
        _percent_decode(
            blank_to_null(
                F.regexp_extract("_metadata.file_path", f"/{name}=([^/]*)/", 1)
            )
        )
    )


def _file_name() -> Column:
    base_name = F.regexp_replace(
        _percent_decode("_metadata.file_name"), _LANDED_AT_PATTERN, ""
    )
    return F.coalesce(_extract_folder_value("file_name"), base_name).alias("file_name")


def read_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Read each CSV file (up to 2 GB) into a single row with its landing time."""
    listing = crowded.list_files(spark, folder, _CSV_FILE_GLOBS)
    files = (
        spark.read.text(folder, wholetext=True, **_CSV_READ_OPTIONS)
        if listing is None
        else crowded.read_whole_texts(listing)
    )
    return files.select(_file_name(), _landed_at(), F.col("value").alias("body"))


def read_export_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read CSV files of any size as lines of ``text``, each with its source file and its split's byte offset."""
    listing = crowded.list_files(spark, folder, _CSV_FILE_GLOBS)
    lines = (
        spark.read.text(folder, lineSep="\n", **_CSV_READ_OPTIONS)
        if listing is None
        else crowded.read_text_lines(listing)
    )
    return _to_export_lines(lines)


def stream_export_lines(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Streaming version of :func:`read_export_lines`. Late-arriving files are accepted regardless of age."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _to_export_lines(reader.text(folder, lineSep="\n", **_CSV_READ_OPTIONS))


def _landed_at() -> Column:
    micros_from_name = blank_to_null(
        F.regexp_extract("_metadata.file_name", _LANDED_AT_PATTERN, 1)
    )
    path_timestamp = F.timestamp_micros(
        F.coalesce(_extract_folder_value("landed_at"), micros_from_name).cast("bigint")
    )
    return F.coalesce(path_timestamp, "_metadata.file_modification_time").alias(
        "landed_at"
    )


def _to_export_lines(lines: DataFrame) -> DataFrame:
    return lines.select(
        "_metadata.file_path",
        _file_name(),
        _landed_at(),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.regexp_replace("value", r"\r\z", "").alias("text"),
    )


def read_csv_cells(
    spark: SparkSession, folder: str, num_columns: int = 64
) -> DataFrame:
    """Read CSV files with per-file headers into ``file_name``, ``line_no``, ``header`` and ``cells``.

    Spark's CSV reader streams each file and handles quoted line breaks. The read starts with ``num_columns`` columns
    and is retried with more if a header uses over half of them. Line 0 is the header; empty cells are empty strings.
    """
    column_names = [f"cell_{index}" for index in range(num_columns)]
    reader = spark.read.schema(", ".join(f"{name} string" for name in column_names))
    # Each file is read by a single task, so its records get consecutive IDs. Materializing makes those IDs stable.
    records = materialize(
        reader.csv(folder, multiLine=True, escape='"', **_CSV_READ_OPTIONS).select(
            "_metadata.file_path",
            _file_name(),
            F.monotonically_increasing_id().alias("number"),
            F.array(*[F.coalesce(name, F.lit("")) for name in column_names]).alias(
                "cells"
            ),
        )
    )
    header_aggs = [
        F.min("number").alias("first"),
        F.min_by("cells", "number").alias("header"),
    ]
    header_width = F.array_max(
        F.transform(
            "header", lambda cell, index: F.when(cell != "", index + 1).otherwise(0)
        )
    )
    headers = materialize(
        records.groupBy("file_path").agg(*header_aggs).withColumn("used", header_width)
    )
    if not headers.filter(F.col("used") > num_columns // 2).isEmpty():
        return read_csv_cells(spark, folder, 4 * num_columns)
    return join_dimension(records, headers, ["file_path"]).selectExpr(
        "file_name",
        "int(number - first) AS line_no",
        "slice(header, 1, used) AS header",
        "slice(cells, 1, used) AS cells",
    )


def read_budgets(spark: SparkSession, folder: str) -> DataFrame:
    """Read all budget files, mapping columns by each file's header. Includes the file name, which encodes the year."""
    columns = [
        blank_to_null(get_cell_by_header(BUDGET_HEADINGS[field.name]))
        .try_cast(field.dataType)
        .alias(field.name)
        for field in StructType.fromDDL(TABLE_SCHEMAS["budget_rows"])[1:]
    ]
    return (
        read_csv_cells(spark, folder)
        .filter("line_no > 0")
        .select("file_name", *columns)
    )


def read_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Read manually maintained CSV sheets as string cells; line 0 is the header."""
    sheet = F.regexp_replace("file_name", r"\.csv\z", "")
    return read_csv_cells(spark, folder).select(
        sheet.alias("sheet"), "line_no", "cells"
    )


def read_typed_csv(
    spark: SparkSession, path: str, schema: str, keep_others: bool = False
) -> DataFrame:
    """Read CSV files that share a header, selecting the columns of ``schema`` by name and casting them.

    Passing the schema to Spark's reader would match columns by position instead. Extra columns are dropped, or kept
    as strings if ``keep_others`` is set. A value that cannot be cast raises an error.
    """
    fields = StructType.fromDDL(schema)
    if not Storage(spark, path).has_files(path):
        return empty_table(spark, fields)
    raw_df = spark.read.csv(
        path, header=True, multiLine=True, escape='"', enforceSchema=False
    )
    require_columns(raw_df, fields.names, path)
    extra_columns = [
        f"`{name}`"
        for name in raw_df.columns
        if keep_others and name not in fields.names
    ]
    return raw_df.select(
        *[F.col(field.name).cast(field.dataType) for field in fields], *extra_columns
    )


def write_csv(df: DataFrame, folder: str) -> None:
    """Write a flat table to a new directory as CSV that spreadsheets and :func:`read_typed_csv` can read losslessly."""
    df.write.csv(
        folder,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )

"""The raw CSV archive: its file listing, its header check and its flight rows.

The archive arrives in one of two shapes, and both lead to the same columns:

* a *row table* with one row per data line (``file_path``, ``line_no`` and
  one text column per CSV column, already matched to its header name), or
* a folder tree of CSV files, read by :func:`read_csv_tree`, which matches
  every file's columns by the names in that file's own header.

``history_rows`` turns either shape into the typed seven-column flight
record (the *history rows*).  Everything is one ``select`` over the scan, so
Spark prunes the unused columns (``YEAR``, ``DISTANCE``) from the Parquet
read and keeps the parse inside whole-stage code generation.
"""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from contrail.functions.parsing import (
    folder_year,
    is_csv_input,
    parse_flight_date,
    parse_measure,
)
from contrail.schema import FLIGHT_COLUMNS, STANDARD_HEADER

# The seven flight column names every CSV header must contain, in report order.
REQUIRED_NAMES = list(FLIGHT_COLUMNS)


class ArchiveError(RuntimeError):
    """The archive cannot be loaded: no inputs, or a header without the flight columns."""


def csv_lines(rows: DataFrame) -> DataFrame:
    """Keep the data lines of CSV inputs; backups, notes and hidden files drop out."""
    return rows.where(is_csv_input(F.col("file_path")))


def history_rows(rows: DataFrame) -> DataFrame:
    """Normalise raw archive lines to the seven typed flight columns.

    Drops no row, trims no code and removes no duplicate: repeated lines,
    re-exported files and stray-year rows all stay, and unparseable values
    become NULL.
    """
    return rows.select(*history_columns())


def history_columns() -> list[Column]:
    return [
        parse_flight_date(F.col("FL_DATE")).alias("FL_DATE"),
        F.col("OP_UNIQUE_CARRIER"),
        F.col("ORIGIN"),
        F.col("DEST"),
        parse_measure(F.col("DEP_DELAY")).alias("DEP_DELAY"),
        parse_measure(F.col("ARR_DELAY")).alias("ARR_DELAY"),
        parse_measure(F.col("CANCELLED")).alias("CANCELLED"),
    ]


def load_history(spark: SparkSession, archive_rows_path: str) -> DataFrame:
    """History rows of every CSV input in an archive row table."""
    return history_rows(csv_lines(spark.read.parquet(archive_rows_path)))


def input_manifest(listing: DataFrame) -> DataFrame:
    """CSV inputs of an archive listing with their sizes and year folder.

    ``listing`` has ``file_path`` and ``size_bytes``.  Header-only files are
    included; ``.csv.bak``, ``.txt``, ``.crc``, markers and hidden files are not.
    """
    return listing.where(is_csv_input(F.col("file_path"))).select(
        "file_path",
        "size_bytes",
        folder_year(F.col("file_path")).alias("folder_year"),
    )


def require_inputs(manifest: DataFrame) -> DataFrame:
    """Fail when a manifest is empty; a load must never replace history with nothing."""
    if manifest.isEmpty():
        raise ArchiveError("the archive holds no CSV input file")
    return manifest


def header_check(listing: DataFrame) -> DataFrame:
    """Classify the header line of every CSV input: ``ok``, ``reordered`` or ``missing``.

    Names are compared exactly after splitting on commas and trimming spaces.
    ``missing_names`` lists the absent flight columns in table order.
    """
    files = listing.where(is_csv_input(F.col("file_path")))
    names = F.transform(F.split(F.col("header_line"), ","), lambda n: F.trim(n))
    absent = F.filter(
        F.array(*[F.lit(n) for n in REQUIRED_NAMES]),
        lambda n: ~F.coalesce(F.array_contains(names, n), F.lit(False)),
    )
    missing = F.when(F.col("header_line").isNull(), F.array(*[F.lit(n) for n in REQUIRED_NAMES])).otherwise(absent)
    return files.select(
        "file_path",
        "header_line",
        F.when(F.size(missing) > 0, F.lit("missing"))
        .when(F.col("header_line") == F.lit(STANDARD_HEADER), F.lit("ok"))
        .otherwise(F.lit("reordered"))
        .alias("status"),
        missing.cast("array<string>").alias("missing_names"),
    )


def require_headers(checked: DataFrame) -> None:
    """Fail when some CSV header lacks a flight column (one small job over the listing)."""
    bad = checked.where(F.col("status") == "missing").select("file_path", "missing_names").limit(5).collect()
    if bad:
        detail = "; ".join(f"{r.file_path}: {', '.join(r.missing_names)}" for r in bad)
        raise ArchiveError(f"CSV header without flight columns: {detail}")


def first_lines(spark: SparkSession, root: str | list[str]) -> DataFrame:
    """``(file_path, header_line)``: the first line of every CSV file below ``root``."""
    text = (
        spark.read.schema(StructType([StructField("line", StringType())]))
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*.csv")
        .text(root)
        .select(F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_block_start").alias("block"), "line")
    )
    # lines of a split keep their order, which the ids follow
    return (
        text.where("block = 0")
        .withColumn("at", F.monotonically_increasing_id())
        .groupBy("file_path")
        .agg(F.min_by("line", "at").alias("header_line"))
    )


def column_names(header_line: str) -> list[str]:
    """Trimmed column names of a header line; a repeated name is numbered, and the first one counts."""
    names: list[str] = []
    for i, name in enumerate(header_line.removeprefix("\ufeff").split(",")):
        name = name.strip().strip('"').strip()
        names.append(name if name and name not in names else f"{name}_{i}")
    return names


def read_csv_tree(spark: SparkSession, root: str | list[str]) -> DataFrame:
    """Read a folder tree of CSV files into archive lines, matching columns by header name.

    Spark's CSV reader takes column names from one header and matches every
    other file by position, which silently swaps values of a file whose header
    is reordered.  Here files are grouped by their first line, and each group is
    read once with its own names, however many columns it has.  A header line
    that is repeated further down in a file is not data.

    Returns ``file_path``, ``line_no`` (NULL: a split file has no line
    numbers) and one text column per header name used by the flight record.
    """
    groups: dict[tuple[str, ...], list[str]] = {}
    for row in first_lines(spark, root).toLocalIterator():
        groups.setdefault(tuple(column_names(row.header_line)), []).append(unquote(row.file_path))
    wanted = ["YEAR", *FLIGHT_COLUMNS, "DISTANCE"]
    empty = StructType([StructField("file_path", StringType()), StructField("line_no", LongType()), *(StructField(n, StringType()) for n in wanted)])
    parts = [spark.createDataFrame([], empty)]
    for names, paths in groups.items():
        schema = StructType([StructField(n, StringType()) for n in names])
        lines = spark.read.schema(schema).option("header", True).option("enforceSchema", True).csv(paths)
        if "FL_DATE" in names:
            lines = lines.where(F.coalesce(F.trim(F.col("FL_DATE")) != "FL_DATE", F.lit(True)))
        parts.append(
            lines.select(
                F.col("_metadata.file_path").alias("file_path"),
                F.lit(None).cast("bigint").alias("line_no"),
                *[F.col(f"`{n}`") if n in names else F.lit(None).cast("string").alias(n) for n in wanted],
            )
        )
    return reduce(DataFrame.unionByName, parts)


def list_archive(spark: SparkSession, root: str) -> DataFrame:
    """Directory listing of an archive tree: path, size, modification time and CSV header.

    Only file metadata is read for the listing (Spark prunes the ``content``
    column of the ``binaryFile`` source); header lines come from the CSV
    files' own header rows.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(root)
        .select(
            F.col("_metadata.file_path").alias("file_path"),
            F.col("length").alias("size_bytes"),
            F.col("modificationTime").alias("modified_at"),
        )
    )
    return files.join(first_lines(spark, root), "file_path", "left")


# DuckDB statement for the history rows over the archive row table, used by tests as
# an independent statement of the parse rules.
HISTORY_ROWS_SQL = r"""
SELECT
  CASE WHEN regexp_matches(FL_DATE, '^\d{1,2}/\d{1,2}/\d+ \d{1,2}:\d{1,2}:\d{1,2} [AaPp][Mm]$')
        AND CAST(regexp_extract(FL_DATE, '^\d+/\d+/\d+ (\d+):', 1) AS INT) BETWEEN 1 AND 12
        AND CAST(regexp_extract(FL_DATE, '^\d+/\d+/\d+ \d+:(\d+):', 1) AS INT) <= 59
        AND CAST(regexp_extract(FL_DATE, '^\d+/\d+/\d+ \d+:\d+:(\d+) ', 1) AS INT) <= 59
       THEN try(make_date(CAST(regexp_extract(FL_DATE, '^\d+/\d+/(\d+) ', 1) AS BIGINT),
                          CAST(regexp_extract(FL_DATE, '^(\d+)/', 1) AS BIGINT),
                          CAST(regexp_extract(FL_DATE, '^\d+/(\d+)/', 1) AS BIGINT)))
  END AS FL_DATE,
  OP_UNIQUE_CARRIER, ORIGIN, DEST,
  CASE WHEN regexp_matches(DEP_DELAY, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$')
       THEN try_cast(trim(DEP_DELAY) AS DOUBLE) END AS DEP_DELAY,
  CASE WHEN regexp_matches(ARR_DELAY, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$')
       THEN try_cast(trim(ARR_DELAY) AS DOUBLE) END AS ARR_DELAY,
  CASE WHEN regexp_matches(CANCELLED, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$')
       THEN try_cast(trim(CANCELLED) AS DOUBLE) END AS CANCELLED
FROM archive_rows
WHERE file_path LIKE '%.csv'
  AND regexp_extract(file_path, '([^/]*)$', 1) NOT LIKE '.%'
  AND NOT starts_with(regexp_extract(file_path, '([^/]*)$', 1), '_')
"""

# DuckDB statement for the manifest of CSV inputs.
INPUT_MANIFEST_SQL = r"""
SELECT file_path, size_bytes,
       CAST(NULLIF(regexp_extract(file_path, 'flights/(\d{4})/', 1), '') AS INTEGER) AS folder_year
FROM archive_files
WHERE file_path LIKE '%.csv'
  AND regexp_extract(file_path, '([^/]*)$', 1) NOT LIKE '.%'
  AND NOT starts_with(regexp_extract(file_path, '([^/]*)$', 1), '_')
"""

# DuckDB statement for the header check of the CSV inputs.
HEADER_CHECK_SQL = (
    r"""
WITH f AS (
  SELECT file_path, header_line, list_transform(string_split(header_line, ','), lambda x: trim(x)) AS names
  FROM archive_files
  WHERE file_path LIKE '%.csv'
    AND regexp_extract(file_path, '([^/]*)$', 1) NOT LIKE '.%'
    AND NOT starts_with(regexp_extract(file_path, '([^/]*)$', 1), '_')),
m AS (
  SELECT file_path, header_line,
         CASE WHEN header_line IS NULL
              THEN ['FL_DATE', 'OP_UNIQUE_CARRIER', 'ORIGIN', 'DEST', 'DEP_DELAY', 'ARR_DELAY', 'CANCELLED']
              ELSE list_filter(['FL_DATE', 'OP_UNIQUE_CARRIER', 'ORIGIN', 'DEST', 'DEP_DELAY', 'ARR_DELAY', 'CANCELLED'],
                               lambda r: NOT list_contains(names, r)) END AS missing
  FROM f)
SELECT file_path, header_line,
       CASE WHEN len(missing) > 0 THEN 'missing' WHEN header_line = '"""
    + STANDARD_HEADER
    + """' THEN 'ok' ELSE 'reordered' END AS status,
       missing AS missing_names
FROM m
"""
)

"""Data-quality reports over the archive and the normalised history.

These are the checks a load is validated with: which lines could not be
parsed, which rows were filed under the wrong year, which flights repeat,
which code spellings are not canonical, and how many values are missing.
All of them are scans plus one partially aggregated shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions.parsing import canonical_code, folder_year, parse_flight_date, parse_measure, present
from contrail.operators.stats import history_sql
from contrail.schema import CODE_COLUMNS, FLIGHT_COLUMNS
from contrail.sources.archive import HISTORY_ROWS_SQL


def null_profile(flights: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per column: row count, NULL count (NaN is not NULL) and NULL percentage.

    One aggregate computes every count in a single pass; the result is then
    unpivoted to one row per column.
    """
    columns = columns or list(FLIGHT_COLUMNS)
    counts = flights.agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count(F.when(F.col(c).isNull(), F.lit(1))).alias(f"null_{i}") for i, c in enumerate(columns)],
    )
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"null_{i}").alias("n_null")) for i, c in enumerate(columns)])
    ).alias("p")
    return counts.select("n_rows", pairs).select(
        "p.column_name",
        "n_rows",
        "p.n_null",
        F.when(F.col("n_rows") > 0, F.lit(100.0) * F.col("p.n_null") / F.col("n_rows")).alias("null_pct"),
    )


def known_codes(carriers: DataFrame, airports: DataFrame) -> DataFrame:
    """Valid codes per flight field: carrier codes for the carrier, airport codes for both ends."""
    carrier = carriers.select(F.lit("OP_UNIQUE_CARRIER").alias("field"), F.col("carrier_code").alias("code"))
    ends = airports.select(
        F.explode(F.array(F.lit("ORIGIN"), F.lit("DEST"))).alias("field"), F.col("airport_code").alias("code")
    )
    return carrier.unionByName(ends).where(F.col("code").isNotNull()).distinct()


def code_variants(flights: DataFrame, carriers: DataFrame, airports: DataFrame) -> DataFrame:
    """Every stored spelling of the three code fields, its canonical form and whether it is known.

    Flights are counted per combination of the three fields first, and only those
    counts are split by field; the lookups have one row per code, so joining
    them adds a small build side that Spark broadcasts when it fits.
    """
    combinations = flights.groupBy(*CODE_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    entries = combinations.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("raw_code")) for c in CODE_COLUMNS])), "n"
    )
    counted = (
        entries.where(F.col("raw_code").isNotNull())
        .groupBy("field", "raw_code")
        .agg(F.sum("n").alias("n_rows"))
        .withColumn("canonical_code", canonical_code(F.col("raw_code")))
    )
    lookup = known_codes(carriers, airports).select(
        F.col("field").alias("k_field"), F.col("code").alias("k_code"), F.lit(True).alias("hit")
    )
    joined = counted.join(
        lookup, (F.col("field") == F.col("k_field")) & (F.col("canonical_code") == F.col("k_code")), "left"
    )
    return joined.select(
        "field",
        "raw_code",
        "canonical_code",
        "n_rows",
        (F.col("raw_code") == F.col("canonical_code")).alias("is_canonical"),
        F.coalesce(F.col("hit"), F.lit(False)).alias("known"),
    )


def _brought_together(flights: DataFrame) -> DataFrame:
    """The flights with equal rows in one task.

    Hardly any row repeats within a task's share of the input, so to look for repeats there would only fill
    the task's memory with nearly all of its rows, which well-compressed files have by the million.
    """
    return flights.select(*FLIGHT_COLUMNS).repartition(*FLIGHT_COLUMNS)


def exact_duplicates(flights: DataFrame) -> DataFrame:
    """Flight rows occurring more than once with identical values in all seven columns."""
    return (
        _brought_together(flights)
        .groupBy(*FLIGHT_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def dedup(flights: DataFrame) -> DataFrame:
    """History with every fully repeated flight row kept once (NULL equals NULL)."""
    return _brought_together(flights).dropDuplicates()


def quarantine(lines: DataFrame) -> DataFrame:
    """Archive lines with a date or measure that is present but cannot be parsed.

    A field that is NULL or only spaces is missing, not bad; lines with only
    missing fields are not quarantined.
    """

    def bad(raw: str, parsed) -> F.Column:
        return present(F.col(raw)) & parsed.isNull()

    flagged = lines.select(
        "file_path",
        "line_no",
        F.col("FL_DATE").alias("raw_fl_date"),
        bad("FL_DATE", parse_flight_date(F.col("FL_DATE"))).alias("bad_date"),
        bad("DEP_DELAY", parse_measure(F.col("DEP_DELAY"))).alias("bad_dep"),
        bad("ARR_DELAY", parse_measure(F.col("ARR_DELAY"))).alias("bad_arr"),
        bad("CANCELLED", parse_measure(F.col("CANCELLED"))).alias("bad_cancel"),
    )
    return flagged.where(F.col("bad_date") | F.col("bad_dep") | F.col("bad_arr") | F.col("bad_cancel"))


def stray_year_rows(lines: DataFrame) -> DataFrame:
    """Archive lines whose flight year differs from the year folder they were filed under."""
    dated = lines.select(
        "file_path",
        "line_no",
        folder_year(F.col("file_path")).alias("folder_year"),
        parse_flight_date(F.col("FL_DATE")).alias("FL_DATE"),
    )
    return dated.where(
        F.col("FL_DATE").isNotNull()
        & F.col("folder_year").isNotNull()
        & (F.year("FL_DATE") != F.col("folder_year"))
    )


def file_profile(lines: DataFrame) -> DataFrame:
    """Per CSV file: lines, unparsed days, day range, cancellations and stray-year rows."""
    typed = lines.select(
        "file_path",
        parse_flight_date(F.col("FL_DATE")).alias("d"),
        parse_measure(F.col("CANCELLED")).alias("c"),
    ).withColumn("fy", folder_year(F.col("file_path")))
    return typed.groupBy("file_path").agg(
        F.first("fy").alias("folder_year"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("d").isNull(), F.lit(1))).alias("n_null_date"),
        F.min("d").alias("min_date"),
        F.max("d").alias("max_date"),
        F.count(F.when(F.col("c") == F.lit(1.0), F.lit(1))).alias("n_cancelled"),
        F.count(
            F.when(F.col("d").isNotNull() & F.col("fy").isNotNull() & (F.year("d") != F.col("fy")), F.lit(1))
        ).alias("n_stray"),
    )


HISTORY_NULL_PROFILE_SQL = history_sql(
    """SELECT column_name, n_rows, n_null, 100.0 * n_null / n_rows AS null_pct FROM (
  SELECT 'FL_DATE' AS column_name, count(*) AS n_rows, count(*) - count(FL_DATE) AS n_null FROM h
  UNION ALL SELECT 'OP_UNIQUE_CARRIER', count(*), count(*) - count(OP_UNIQUE_CARRIER) FROM h
  UNION ALL SELECT 'ORIGIN', count(*), count(*) - count(ORIGIN) FROM h
  UNION ALL SELECT 'DEST', count(*), count(*) - count(DEST) FROM h
  UNION ALL SELECT 'DEP_DELAY', count(*), count(*) - count(DEP_DELAY) FROM h
  UNION ALL SELECT 'ARR_DELAY', count(*), count(*) - count(ARR_DELAY) FROM h
  UNION ALL SELECT 'CANCELLED', count(*), count(*) - count(CANCELLED) FROM h)"""
)

CODE_VARIANTS_SQL = history_sql(
    r""", e AS (
  SELECT 'OP_UNIQUE_CARRIER' AS field, OP_UNIQUE_CARRIER AS raw_code FROM h
  UNION ALL SELECT 'ORIGIN', ORIGIN FROM h
  UNION ALL SELECT 'DEST', DEST FROM h),
c AS (SELECT field, raw_code, count(*) AS n_rows,
             upper(regexp_replace(raw_code, '^\s+|\s+$', '', 'g')) AS canonical_code
      FROM e WHERE raw_code IS NOT NULL GROUP BY 1, 2),
k AS (SELECT 'OP_UNIQUE_CARRIER' AS field, carrier_code AS code FROM carriers
      UNION SELECT 'ORIGIN', airport_code FROM airports UNION SELECT 'DEST', airport_code FROM airports)
SELECT c.field, raw_code, canonical_code, n_rows, raw_code = canonical_code AS is_canonical,
       EXISTS (SELECT 1 FROM k WHERE k.field = c.field AND k.code = c.canonical_code) AS known
FROM c"""
)

HISTORY_EXACT_DUPLICATES_SQL = history_sql(
    """SELECT FL_DATE, OP_UNIQUE_CARRIER, ORIGIN, DEST, DEP_DELAY, ARR_DELAY, CANCELLED, count(*) AS copies
FROM h GROUP BY ALL HAVING count(*) > 1"""
)

HISTORY_DEDUP_SQL = history_sql("SELECT DISTINCT * FROM h")

HISTORY_QUARANTINE_SQL = (
    r"""
SELECT * FROM (
  SELECT file_path, line_no, raw_fl_date,
         raw_fl_date IS NOT NULL AND trim(raw_fl_date) <> '' AND FL_DATE IS NULL AS bad_date,
         raw_dep IS NOT NULL AND trim(raw_dep) <> '' AND DEP_DELAY IS NULL AS bad_dep,
         raw_arr IS NOT NULL AND trim(raw_arr) <> '' AND ARR_DELAY IS NULL AS bad_arr,
         raw_cancel IS NOT NULL AND trim(raw_cancel) <> '' AND CANCELLED IS NULL AS bad_cancel
  FROM ("""
    + HISTORY_ROWS_SQL.replace(
        "SELECT\n",
        "SELECT file_path, line_no, FL_DATE AS raw_fl_date, DEP_DELAY AS raw_dep, ARR_DELAY AS raw_arr, "
        "CANCELLED AS raw_cancel,\n",
        1,
    )
    + """))
WHERE bad_date OR bad_dep OR bad_arr OR bad_cancel
"""
)

HISTORY_STRAY_YEAR_ROWS_SQL = (
    r"""
SELECT file_path, line_no, folder_year, FL_DATE FROM (
  SELECT *, CAST(NULLIF(regexp_extract(file_path, 'flights/(\d{4})/', 1), '') AS INTEGER) AS folder_year FROM ("""
    + HISTORY_ROWS_SQL.replace("SELECT\n", "SELECT file_path, line_no,\n", 1)
    + """))
WHERE FL_DATE IS NOT NULL AND folder_year IS NOT NULL AND year(FL_DATE) <> folder_year
"""
)

ARCHIVE_FILE_PROFILE_SQL = (
    r"""
SELECT file_path, any_value(folder_year) AS folder_year, count(*) AS n_rows,
       count(*) - count(FL_DATE) AS n_null_date, min(FL_DATE) AS min_date, max(FL_DATE) AS max_date,
       count(*) FILTER (WHERE CANCELLED = 1.0) AS n_cancelled,
       count(*) FILTER (WHERE FL_DATE IS NOT NULL AND folder_year IS NOT NULL AND year(FL_DATE) <> folder_year) AS n_stray
FROM (
  SELECT *, CAST(NULLIF(regexp_extract(file_path, 'flights/(\d{4})/', 1), '') AS INTEGER) AS folder_year FROM ("""
    + HISTORY_ROWS_SQL.replace("SELECT\n", "SELECT file_path,\n", 1)
    + """))
GROUP BY file_path
"""
)

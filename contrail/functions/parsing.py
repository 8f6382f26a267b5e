"""Scalar parsing rules, all as built-in Spark expressions (no Python UDFs).

Spark's own casts are more lenient than the archive's rules (they accept
``NaN``, ``5d``, ``2024-03`` or padded dates) and, with ANSI mode on, plain
casts raise on bad input.  Each rule below therefore gates the text with a
regular expression and then converts it with a ``try_*`` function, so bad
text always becomes NULL and the result does not depend on the session's
ANSI setting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, TimestampNTZType

from contrail.schema import MESSAGE_SCHEMA

# Archive day text: M/d/y h:m:s a, each field one or two digits, year digits as written.
US_TIMESTAMP_PATTERN = r"^\d{1,2}/\d{1,2}/\d+ \d{1,2}:\d{1,2}:\d{1,2} [AaPp][Mm]$"
US_TIMESTAMP_FORMAT = "M/d/y h:m:s a"

# Decimal text: optional sign, digits with an optional fraction, optional exponent,
# optional surrounding white space.
DECIMAL_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"

# ISO day text in messages: yyyy-M-d, optionally followed by a time part.
ISO_DATE_PATTERN = r"^\d{4}-\d{1,2}-\d{1,2}([T ].*)?$"

# Folder that holds the year folders, unless a job names another.
ARCHIVE_ROOT = "flights"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_flight_date(text) -> Column:
    """Archive day text (``M/d/y h:m:s a``) to a date; anything else is NULL.

    Impossible calendar days (``2/30``), hour 0 or 13 with AM/PM, surrounding
    spaces, ISO and day-first forms all give NULL.  A two-digit year is taken
    literally, so ``1/5/21`` is year 21.
    """
    t = _col(text)
    return F.when(
        t.rlike(US_TIMESTAMP_PATTERN),
        F.try_to_timestamp(t, F.lit(US_TIMESTAMP_FORMAT)).cast("date"),
    )


def parse_measure(text) -> Column:
    """Decimal text to double; ``NA``, ``-``, ``1,5``, ``NaN``, empty and NULL give NULL."""
    t = _col(text)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def parse_iso_date(text) -> Column:
    """ISO day text of a message (``2026-11-03``, ``2026-11-3T10:00``) to a date."""
    t = _col(text)
    return F.when(t.rlike(ISO_DATE_PATTERN), t.try_cast("date"))


def present(text) -> Column:
    """True when a raw field carries something other than white space."""
    t = _col(text)
    return t.isNotNull() & (F.trim(t) != F.lit(""))


def parse_payload(value) -> Column:
    """Message bytes (or text) parsed against the fixed message schema, as one struct.

    Field names match exactly; a missing field, a JSON null or a quoted
    number is NULL; a value that is not a JSON object gives all NULLs.
    """
    # within brackets, text after the object or a second object shows
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    text = F.concat(F.lit("["), _col(value).cast("string"), F.lit("]"))
    found = F.from_json(text, ArrayType(MESSAGE_SCHEMA), strict)
    # as the value of a lambda variable, the parsed text is computed once for both uses
    return F.transform(F.array(found), lambda f: F.when(F.size(f) == 1, F.get(f, F.lit(0))))[0]


def payload_fields(parsed) -> list[Column]:
    """The seven typed flight fields of a parsed payload (see :func:`parse_payload`)."""
    p = _col(parsed)
    return [
        parse_iso_date(p["FL_DATE"]).alias("FL_DATE"),
        p["OP_UNIQUE_CARRIER"].alias("OP_UNIQUE_CARRIER"),
        p["ORIGIN"].alias("ORIGIN"),
        p["DEST"].alias("DEST"),
        p["DEP_DELAY"].alias("DEP_DELAY"),
        p["ARR_DELAY"].alias("ARR_DELAY"),
        p["CANCELLED"].alias("CANCELLED"),
    ]


def decode_payload(value) -> Column:
    """Message bytes to the seven typed flight fields, as one struct (for single-column use).

    Operators over whole tables parse once into a column and then take the
    fields from it (``decode_messages``), so the JSON is parsed once per row.
    """
    return F.struct(*payload_fields(parse_payload(value)))


def is_csv_input(path) -> Column:
    """A CSV input of the archive: ends in ``.csv`` and its file name is not hidden.

    Names starting with ``.`` or ``_`` are skipped, as Spark's file sources do.
    """
    p = _col(path)
    name = F.substring_index(p, "/", -1)
    return p.endswith(".csv") & ~name.startswith(".") & ~name.startswith("_")


def folder_year(path, root: str = ARCHIVE_ROOT) -> Column:
    """Integer year of the four-digit folder directly below the folder ``root`` in an archive path, else NULL."""
    return F.nullif(F.regexp_extract(_col(path), rf"\Q{root.rstrip('/')}\E/(\d{{4}})/", 1), F.lit("")).cast("int")


def year_folder(path, root: str = ARCHIVE_ROOT) -> Column:
    """An archive path up to and including its year folder, or an empty text without one."""
    return F.regexp_extract(_col(path), rf"^(.*?\Q{root.rstrip('/')}\E/\d{{4}}/)", 1)


def canonical_code(code) -> Column:
    """A code with surrounding white space removed and letters upper-cased."""
    return F.upper(F.regexp_replace(_col(code), r"^\s+|\s+$", ""))


def utc_day(ts, dtype: DataType) -> Column:
    """UTC calendar day of a broker timestamp of either timestamp type."""
    t = _col(ts)
    if isinstance(dtype, TimestampNTZType):
        return F.to_date(t)
    return F.date_from_unix_date(F.floor(F.unix_micros(t) / F.lit(86_400_000_000)).cast("int"))


def epoch_micros(ts, dtype: DataType) -> Column:
    """Microseconds since 1970-01-01 00:00 UTC of a broker timestamp, independent of the session zone."""
    t = _col(ts)
    if isinstance(dtype, TimestampNTZType):
        return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), t)
    return F.unix_micros(t)

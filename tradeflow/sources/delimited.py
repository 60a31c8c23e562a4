"""Comma-separated customer extracts: writing, reading back, and parsing file bodies held in a column.

Writing quotes any field that holds a comma, quote or line break (quotes inside are doubled), writes
NULL as an empty field and keeps leading and trailing blanks. Parsing bodies works on whole file
texts already in a table: each body is split into lines and every line is parsed with built-in
string functions, so the work runs in the JVM and spreads over tasks like any other column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Commas split fields only outside double quotes: a quote opens a quoted stretch wherever it stands
# and the next quote closes it (a doubled quote closes and reopens). A field is a run of characters
# other than comma and quote, and of quoted stretches; in the last field an unclosed stretch runs to
# the end of the line. A line holds exactly two fields when it matches this pattern.
# Possessive repeats keep long lines from using up the stack.
_FIELD = r'((?:[^,"]++|"[^"]*+")*+)'
_LAST_FIELD = r'((?:[^,"]++|"[^"]*+")*+(?:"[^"]*+)?+)'
TWO_FIELDS = f"^{_FIELD},{_LAST_FIELD}$"
DECIMAL_INTEGER = r"^-?[0-9]+$"

_WRITE_OPTIONS = {
    "header": "false",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "lineSep": "\n",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as UTF-8 comma-separated text without header into the folder ``path``."""
    df.write.options(**_WRITE_OPTIONS).csv(path)


# A reader-side NULL marker that never appears in a field: only unquoted empty fields become NULL,
# while a quoted empty field ("") reads back as an empty string.
_NO_TEXT = "\u0000"


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read files written by :func:`write_csv` with an explicit schema; fails on malformed lines."""
    return (
        spark.read.schema(schema)
        .options(header="false", sep=",", quote='"', escape='"', multiLine="true", mode="FAILFAST", encoding="UTF-8")
        .option("nullValue", _NO_TEXT)
        .option("lineSep", "\n")
        .csv(path)
    )


def unquote(field: Column) -> Column:
    """A parsed field's value: a field that starts and ends with a quote loses both and has doubled
    quotes undone; any other field is kept as written."""
    inner = F.regexp_replace(F.regexp_extract(field, r'(?s)^"(.*)"\z', 1), '""', '"')
    return F.when(field.rlike(r'(?s)^".*"\z'), inner).otherwise(field)


def body_lines(files: DataFrame, body: str = "body") -> DataFrame:
    """One row per line of each body: ``line_number`` from 1 and ``text`` without a trailing CR.

    Lines end at LF; an empty last line (a body ending in LF) is not a line.
    """
    parts = F.split(F.col(body), "\n", -1)
    n = F.size(parts)
    exploded = files.select("*", F.posexplode(parts).alias("_pos", "_raw"), n.alias("_n"))
    kept = exploded.where(~((F.col("_pos") == F.col("_n") - 1) & (F.col("_raw") == "")))
    return kept.drop(body).select(
        "*",
        (F.col("_pos") + 1).cast("int").alias("line_number"),
        F.regexp_replace(F.col("_raw"), "\r$", "").alias("text"),
    ).drop("_pos", "_raw", "_n")


def split_fields(lines: DataFrame, first: str, second: str) -> DataFrame:
    """Add the two unquoted fields of ``text`` as ``first`` and ``second``; NULL unless a line has exactly two."""
    shaped = F.col("text").rlike(TWO_FIELDS)
    fields = {name: unquote(F.when(shaped, F.regexp_extract(F.col("text"), TWO_FIELDS, i))) for i, name in ((1, first), (2, second))}
    return lines.withColumns(fields)


def parse_id_name_lines(lines: DataFrame) -> DataFrame:
    """Parse ``text`` as ``id,name``: adds ``customer_id``, ``customer_name`` and ``reason``.

    ``reason`` is NULL for a valid line, ``field_count`` when the line does not hold exactly two
    fields, and ``bad_id`` when the first field is not a decimal integer that fits a bigint. An
    empty name gives NULL.
    """
    staged = split_fields(lines, "_id_text", "_name")
    id_ok = F.col("_id_text").rlike(DECIMAL_INTEGER)
    cid = F.when(id_ok, F.col("_id_text").try_cast("bigint"))
    return staged.select(
        *[c for c in lines.columns],
        cid.alias("customer_id"),
        F.when(F.col("_name") != "", F.col("_name")).alias("customer_name"),
        F.when(F.col("_id_text").isNull(), F.lit("field_count")).when(cid.isNull(), F.lit("bad_id")).alias("reason"),
    )

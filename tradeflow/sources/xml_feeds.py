"""Stock item XML feeds: shredding file bodies into typed rows and writing items back as XML.

A feed is one document ``<StockItems><Item Name="...">...</Item>...</StockItems>``. Bodies are
parsed with Spark's built-in XML support (``from_xml``) against a fixed schema whose leaves are all
text; typing happens afterwards with ``try_cast``, so a missing element or an unreadable value
becomes NULL for that field only. A body that is not well-formed XML is recognised through the
parser's corrupt-record column and is quarantined as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

ROOT_TAG = "StockItems"
ROW_TAG = "Item"
CORRUPT = "_corrupt_record"

PACKAGE_FIELDS = ("UnitPackageID", "OuterPackageID", "QuantityPerOuter", "TypicalWeightPerUnit")
ITEM_FIELDS = ("SupplierID", "LeadTimeDays", "IsChillerStock", "TaxRate", "UnitPrice")

_TEXT_ITEM = StructType(
    [StructField("_Name", StringType())]
    + [StructField("SupplierID", StringType())]
    + [StructField("Package", StructType([StructField(f, StringType()) for f in PACKAGE_FIELDS]))]
    + [StructField(f, StringType()) for f in ITEM_FIELDS if f != "SupplierID"]
)
# Documents are parsed inside an added outer element, which shows a second root or text beside the root.
# Spark collects elements that the schema doesn't name in OTHERS.
OTHERS = "xs_any"
_ROOT = StructType([StructField(ROW_TAG, ArrayType(_TEXT_ITEM))])
DOCUMENT_SCHEMA = StructType(
    [StructField(ROOT_TAG, ArrayType(_ROOT)), StructField(OTHERS, ArrayType(StringType()))]
    + [StructField("_VALUE", StringType()), StructField(CORRUPT, StringType())]
)
_PARSE_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "ignoreSurroundingSpaces": "false",
    "wildcardColName": OTHERS,
}

# Output column -> (path in the parsed item, Spark type).
ITEM_COLUMNS = {
    "supplier_id": ("SupplierID", "bigint"),
    "unit_package_id": ("Package.UnitPackageID", "int"),
    "outer_package_id": ("Package.OuterPackageID", "int"),
    "quantity_per_outer": ("Package.QuantityPerOuter", "int"),
    "typical_weight_per_unit": ("Package.TypicalWeightPerUnit", "decimal(18,3)"),
    "lead_time_days": ("LeadTimeDays", "int"),
    "is_chiller_stock": ("IsChillerStock", "boolean"),
    "tax_rate": ("TaxRate", "decimal(18,3)"),
    "unit_price": ("UnitPrice", "decimal(18,2)"),
}
FEED_FIELDS = tuple(ITEM_COLUMNS)


def _typed(text: Column, spark_type: str) -> Column:
    if spark_type == "boolean":
        t = F.trim(text)
        return F.when(t == "1", F.lit(True)).when(t == "0", F.lit(False))
    return F.trim(text).try_cast(spark_type)


# What may stand before the document element: byte-order mark, XML declaration, processing
# instructions, comments and a document type, which may hold declarations in brackets.
PROLOG = r"(?s)^\x{FEFF}?\s*+(?:(?:<\?.*?\?>|<!--.*?-->|<!DOCTYPE[^\[>]*+(?:\[.*?\]\s*+)?>)\s*+)*+"


def parse_documents(files: DataFrame, body: str = "body") -> DataFrame:
    """Add ``_doc`` (the parsed document), ``well_formed`` and ``feed_root`` to each file row.

    A well-formed document has one root element and no text beside it. ``feed_root`` is true when that
    element is ``StockItems``; items are read only then. A document type is skipped, so a body that
    uses entities declared there counts as malformed.
    """
    inner = F.concat(F.lit("<document>"), F.regexp_replace(F.col(body), PROLOG, ""), F.lit("</document>"))
    parsed = files.withColumn("_doc", F.from_xml(inner, DOCUMENT_SCHEMA, _PARSE_OPTIONS))
    number = lambda name: F.coalesce(F.greatest(F.size(f"_doc.{name}"), F.lit(0)), F.lit(0))
    bare = ~F.coalesce("_doc._VALUE", F.lit("")).rlike(r"\S")
    readable = F.col(f"_doc.{CORRUPT}").isNull() & F.col(body).isNotNull()
    parsed = parsed.withColumn("well_formed", readable & bare & (number(ROOT_TAG) + number(OTHERS) == 1))
    return parsed.withColumn("feed_root", F.col("well_formed") & (number(ROOT_TAG) == 1))


def shred_items(parsed: DataFrame, keep: tuple[str, ...] = ("file_id",)) -> DataFrame:
    """One typed row per ``Item`` of each well-formed document, ``item_position`` from 1.

    Adds ``complete``: true when no field is NULL.
    """
    items = parsed.where("feed_root").select(
        *keep, F.posexplode(F.get(F.col(f"_doc.{ROOT_TAG}"), F.lit(0))[ROW_TAG]).alias("_pos", "_item")
    )
    cols = [F.col("_item._Name").alias("stock_item_name")]
    cols += [_typed(F.col(f"_item.{path}"), t).alias(name) for name, (path, t) in ITEM_COLUMNS.items()]
    typed = items.select(*keep, (F.col("_pos") + 1).cast("int").alias("item_position"), *cols)
    complete = F.lit(True)
    for c in ("stock_item_name", *FEED_FIELDS):
        complete = complete & F.col(c).isNotNull()
    return typed.withColumn("complete", complete)


def item_element(df: DataFrame) -> Column:
    """The ``Item`` element of each stock item row as XML text (NULL values omit their element)."""
    return F.to_xml(item_struct(df), {"rowTag": ROW_TAG})


def item_struct(df: DataFrame) -> Column:
    """A struct shaped like an ``Item`` element: ``_Name`` becomes the attribute ``Name``."""
    return F.struct(
        F.col("stock_item_name").alias("_Name"),
        F.col("supplier_id").alias("SupplierID"),
        F.struct(
            F.col("unit_package_id").alias("UnitPackageID"),
            F.col("outer_package_id").alias("OuterPackageID"),
            F.col("quantity_per_outer").alias("QuantityPerOuter"),
            F.col("typical_weight_per_unit").alias("TypicalWeightPerUnit"),
        ).alias("Package"),
        F.col("lead_time_days").alias("LeadTimeDays"),
        F.col("is_chiller_stock").cast("int").alias("IsChillerStock"),
        F.col("tax_rate").alias("TaxRate"),
        F.col("unit_price").alias("UnitPrice"),
    )


def write_documents(df: DataFrame, path: str) -> None:
    """Write stock item rows as XML documents with root ``StockItems`` (one per output file)."""
    out = df.select(item_struct(df).alias("_i")).select("_i.*")
    out.write.format("xml").option("rootTag", ROOT_TAG).option("rowTag", ROW_TAG).save(path)


def write_files(df: DataFrame, folder: str, name: str, body: str) -> None:
    """Write the text ``body`` of each row as a file of its own, in a subfolder ``name=value`` of ``folder``.

    ``name`` must be unique. Files are in UTF-8 and end with a line feed. Spark's own writer is used, so
    any storage will do and a repeated task leaves no second copy.
    """
    df.select(name, F.col(body).alias("value")).write.partitionBy(name).text(folder)


def read_files(spark: SparkSession, folder: str, name: str, name_type: str) -> DataFrame:
    """The files that :func:`write_files` wrote: ``name`` and the whole text as ``body``."""
    stored = spark.read.schema(f"value string, {name} {name_type}").text(folder, wholetext=True)
    return stored.select(name, F.regexp_replace("value", r"\n\z", "").alias("body"))


def whole_files(spark: SparkSession, path: str) -> DataFrame:
    """Each file under ``path`` as one row: ``file_path`` and the whole text as ``body``.

    Files are read in parallel, one task per file; a single file is never split.
    """
    return spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("body")
    )


def read_feed_files(spark: SparkSession, path: str) -> DataFrame:
    """Shred every XML feed file under ``path`` into typed item rows keyed by ``file_path``.

    Malformed files give no rows; check ``parse_documents(whole_files(...))`` for them.
    """
    return shred_items(parse_documents(whole_files(spark, path)), keep=("file_path",))

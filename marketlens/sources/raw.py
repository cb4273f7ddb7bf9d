"""Raw exports in, typed working tables out.

The exports may be CSV (headed, quoted, with line breaks inside review
messages) or Parquet.  Columns are bound by name against the declared
schemas of ``tables.SCHEMAS``, unknown extra columns are ignored, and every
time column is parsed to ``timestamp_ntz`` (text that is not a real
'yyyy-MM-dd HH:mm:ss' time becomes NULL; the row stays).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.expressions import parse_time
from marketlens.sources.tables import SCHEMAS, conform

# Time columns of each table, parsed in the typed working tables.
TIME_COLUMNS = {
    "shop_orders": (
        "order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
        "order_delivered_customer_date", "order_estimated_delivery_date",
    ),
    "order_items": ("shipping_limit_date",),
    "order_reviews": ("review_creation_date", "review_answer_timestamp"),
}

# Tokens that mean "missing" in the CSV exports.
CSV_NULL_TOKEN = ""


def _in_file_order(df: DataFrame) -> Column:
    """A number that rises with a row's place in its file, and from file to file by name."""
    name = F.element_at(F.split("_metadata.file_path", "/"), -1)
    files = sorted({path.rsplit("/", 1)[1] for path in df.inputFiles()})
    # Each file is read by one task, whose row numbers stay below 2**33.
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    if len(files) < 2:
        return place
    return F.shiftleft(F.array_position(F.lit(files), name) - 1, 33) + place


def read_raw(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw export at ``path``, columns bound by name to the declared schema.

    CSV text may hold line breaks, so one task reads each file whole: a large
    export should come as many files.  Empty CSV text becomes NULL.
    """
    if fmt == "csv":
        df = (
            spark.read.option("header", True).option("escape", '"').option("quote", '"')
            .option("multiLine", True).option("inferSchema", False)
            .option("nullValue", CSV_NULL_TOKEN).option("mode", "PERMISSIVE").option("maxCharsPerColumn", -1)
            .csv(path)
        )
        columns = [F.nullif(F.col(c), F.lit("")).alias(c) for c in df.columns]
        if name == "order_reviews" and "line_no" not in df.columns:
            columns.append(_in_file_order(df).alias("line_no"))  # what "first review" goes by
        df = df.select(*columns)
    else:
        df = spark.read.format(fmt).load(path)
    missing = [f.name for f in SCHEMAS[name].fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"{name}: export at {path} lacks columns {missing}")
    return conform(df, SCHEMAS[name])


def typed(df: DataFrame, name: str) -> DataFrame:
    """The working form of a raw table: time text parsed, everything else as declared."""
    times = TIME_COLUMNS.get(name, ())
    return df.select(*[parse_time(c).alias(c) if c in times else F.col(c) for c in df.columns])

"""Declared schemas shared by every job."""

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 10)

CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("provider", T.StringType()),
        T.StructField("offer_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("cpus", T.DoubleType()),
        T.StructField("ram_gb", T.DoubleType()),
        T.StructField("storage", T.StringType()),
        T.StructField("gpus", T.IntegerType()),
        T.StructField("gpu_name", T.StringType()),
        T.StructField("gpu_ram_gb", T.DoubleType()),
        T.StructField("price_hr", MONEY),
        T.StructField("spot_hr", MONEY),
        T.StructField("attrs", T.MapType(T.StringType(), T.StringType())),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("parse_errors", T.ArrayType(T.StringType())),
    ]
)

CATALOG_COLUMNS = [f.name for f in CATALOG_SCHEMA.fields]

PROVIDERS = ("AWS", "AZURE", "GCP")

# Only the members of an EC2 offer document that the catalog reads: products and
# on-demand terms.  Reserved terms and header fields are left out on purpose, so
# the parser never materialises them.
OFFER_DOCUMENT_SCHEMA = (
    "products MAP<STRING, STRUCT<sku: STRING, productFamily: STRING, "
    "attributes: MAP<STRING, STRING>>>, "
    "terms STRUCT<OnDemand: MAP<STRING, MAP<STRING, STRUCT<"
    "priceDimensions: MAP<STRING, STRUCT<unit: STRING, pricePerUnit: MAP<STRING, STRING>>>>>>>, "
    "_corrupt_record STRING"
)

CELL_SCHEMA = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("table_idx", T.IntegerType()),
        T.StructField("row_idx", T.IntegerType()),
        T.StructField("col_idx", T.IntegerType()),
        T.StructField("is_header", T.BooleanType()),
        T.StructField("text", T.StringType()),
        T.StructField("attrs", T.MapType(T.StringType(), T.StringType())),
        T.StructField("data_amount", T.StringType()),
        # Position of the cell among the cells of the same kind (th or td) in its row.
        T.StructField("kind_idx", T.IntegerType()),
        # Table-grid column once earlier row spans are placed.
        T.StructField("grid_col", T.IntegerType()),
        # True when an earlier cell's rowspan still covers some column of this row.
        T.StructField("row_covered", T.BooleanType()),
    ]
)

SECTION_SCHEMA = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("tag", T.StringType()),
        T.StructField("heading", T.StringType()),
        T.StructField("frame_src", T.StringType()),
    ]
)

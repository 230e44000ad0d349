"""Declared schemas of the landed tables, the staging tables and the target.

Column order is the order of the landed CSV files.  ``REQUIRED`` lists the
columns a load must reject when null: Spark enforces neither ``nullable=False``
on CSV nor ``NOT NULL`` on Parquet, so the loaders check them explicitly.
"""

from __future__ import annotations

from pyspark.sql import types as T

USERS = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("date_of_birth", T.DateType()),
        T.StructField("sign_up_date", T.DateType()),
        T.StructField("updated_at", T.DateType()),
    ]
)

CHEESES = T.StructType(
    [
        T.StructField("cheese_id", T.StringType()),
        T.StructField("cheese_name", T.StringType()),
        T.StructField("cheese_type", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("updated_at", T.DateType()),
    ]
)

UTMS = T.StructType(
    [
        T.StructField("utm_id", T.StringType()),
        T.StructField("utm_source", T.StringType()),
        T.StructField("utm_medium", T.StringType()),
        T.StructField("utm_campaign", T.StringType()),
        T.StructField("utm_term", T.StringType()),
        T.StructField("utm_content", T.StringType()),
        T.StructField("updated_at", T.DateType()),
    ]
)

SALES = T.StructType(
    [
        T.StructField("sale_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("cheese_id", T.StringType()),
        T.StructField("utm_id", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("sale_date", T.TimestampType()),
    ]
)

# Shopper records of many days in one file: those of the landed table with their landing date.
SHOPPER_HISTORY = T.StructType([*USERS.fields, T.StructField("ds", T.DateType())])

# Landed file name -> declared schema.  The file names are those of the
# landing folder: data-<ds>/<name>.csv
LANDED = {"users": USERS, "cheeses": CHEESES, "utms": UTMS, "sales": SALES}

# Landed file name -> name of the typed table holding the same rows with ds.
TYPED_TABLE = {"users": "shoppers", "cheeses": "cheeses", "utms": "utms", "sales": "purchases"}

# Landed file name -> its key column.
KEY_COLUMN = {"users": "user_id", "cheeses": "cheese_id", "utms": "utm_id", "sales": "sale_id"}

# Columns a load rejects when null, per landed file name.
REQUIRED = {
    "users": ["user_id", "user_name", "sign_up_date", "updated_at"],
    "cheeses": ["cheese_id", "cheese_name", "cheese_type", "price", "updated_at"],
    "utms": ["utm_id", "updated_at"],
    "sales": ["sale_id", "user_id", "cheese_id", "utm_id", "quantity", "sale_date"],
}

UTM_ATTRIBUTES = ["utm_source", "utm_medium", "utm_campaign", "utm_term", "utm_content"]

# The stored revenue table, without its partition column.
TARGET = T.StructType(
    [
        T.StructField("sale_id", T.StringType(), False),
        T.StructField("user_id", T.StringType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("cheese_name", T.StringType()),
        T.StructField("cheese_type", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("sale_date", T.TimestampType()),
        T.StructField("utm_source", T.StringType()),
        T.StructField("utm_medium", T.StringType()),
        T.StructField("utm_campaign", T.StringType()),
        T.StructField("utm_term", T.StringType()),
        T.StructField("utm_content", T.StringType()),
        T.StructField("total_revenue", T.DoubleType()),
    ]
)
TARGET_COLUMNS = [f.name for f in TARGET.fields]
TARGET_KEY = "sale_id"
PARTITION_COLUMN = "sale_day"

# The target as stored and read back: the 13 columns plus the day partition.
STORED_TARGET = T.StructType(
    [T.StructField(f.name, f.dataType, True) for f in TARGET.fields]
    + [T.StructField(PARTITION_COLUMN, T.DateType())]
)
STORED_COLUMNS = [f.name for f in STORED_TARGET.fields]

# The merge source before projection: sales plus the dimension attributes.
ENRICHED_COLUMNS = [
    "sale_id", "user_id", "cheese_id", "utm_id", "quantity", "sale_date",
    "user_name", "cheese_name", "cheese_type", "price",
    *UTM_ATTRIBUTES,
]


def columns(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]

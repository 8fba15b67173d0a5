"""Declared schemas of the staging table, the star and the report store."""

from __future__ import annotations

import re

from pyspark.sql import types as T

# Staging table: (column, Spark type, max characters for strings or None).
# Length limits: 255 for emails, product, store and supplier names, store
# location, supplier contact and address; 50 for postal codes and phones; none
# for the description; 100 for every other string.
RAW_COLUMNS: list[tuple[str, str, int | None]] = [
    ("id", "int", None),
    ("customer_first_name", "string", 100),
    ("customer_last_name", "string", 100),
    ("customer_age", "int", None),
    ("customer_email", "string", 255),
    ("customer_country", "string", 100),
    ("customer_postal_code", "string", 50),
    ("customer_pet_type", "string", 100),
    ("customer_pet_name", "string", 100),
    ("customer_pet_breed", "string", 100),
    ("seller_first_name", "string", 100),
    ("seller_last_name", "string", 100),
    ("seller_email", "string", 255),
    ("seller_country", "string", 100),
    ("seller_postal_code", "string", 50),
    ("product_name", "string", 255),
    ("product_category", "string", 100),
    ("product_price", "decimal(10,2)", None),
    ("product_quantity", "int", None),
    ("sale_date", "date", None),
    ("sale_quantity", "int", None),
    ("sale_total_price", "decimal(10,2)", None),
    ("store_name", "string", 255),
    ("store_location", "string", 255),
    ("store_city", "string", 100),
    ("store_state", "string", 100),
    ("store_country", "string", 100),
    ("store_phone", "string", 50),
    ("store_email", "string", 255),
    ("pet_category", "string", 100),
    ("product_weight", "decimal(10,2)", None),
    ("product_color", "string", 100),
    ("product_size", "string", 100),
    ("product_brand", "string", 100),
    ("product_material", "string", 100),
    ("product_description", "string", None),
    ("product_rating", "decimal(3,2)", None),
    ("product_reviews", "int", None),
    ("product_release_date", "date", None),
    ("product_expiry_date", "date", None),
    ("supplier_name", "string", 255),
    ("supplier_contact", "string", 255),
    ("supplier_email", "string", 255),
    ("supplier_phone", "string", 50),
    ("supplier_address", "string", 255),
    ("supplier_city", "string", 100),
    ("supplier_country", "string", 100),
]

RAW_NAMES = [c for c, _, _ in RAW_COLUMNS]


def ddl(columns: list[tuple[str, str]]) -> str:
    return ", ".join(f"{c} {t}" for c, t in columns)


RAW_DDL = ddl([(c, t) for c, t, _ in RAW_COLUMNS])

STAR_DDL: dict[str, str] = {
    "dim_customer": "customer_id bigint, first_name string, last_name string, age int, "
    "email string, country string, postal_code string",
    "dim_seller": "seller_id bigint, first_name string, last_name string, email string, "
    "country string, postal_code string",
    "dim_product": "product_id bigint, product_name string, category string, price decimal(10,2), "
    "stock_quantity int, review_rating decimal(3,2), review_comment string",
    "dim_store": "store_id bigint, store_name string, location string, city string, state string, "
    "country string, phone string, email string",
    "dim_supplier": "supplier_id bigint, supplier_name string, contact_name string, country string, "
    "email string, phone string",
    "fact_sales": "fact_id bigint, customer_id bigint, seller_id bigint, product_id bigint, "
    "store_id bigint, supplier_id bigint, sale_date date, quantity int, total_price decimal(10,2)",
}

STAR_KEYS = {
    "dim_customer": "customer_id",
    "dim_seller": "seller_id",
    "dim_product": "product_id",
    "dim_store": "store_id",
    "dim_supplier": "supplier_id",
    "fact_sales": "fact_id",
}

STAR_TABLES = list(STAR_DDL)

# Report store: column types as the store declares them, and each report's
# storage sort key, in the order the report job writes them.
REPORT_DDL: dict[str, str] = {
    "report_product_sales": "product_name string, category string, total_quantity bigint, "
    "total_revenue double, avg_rating double, reviews_count bigint",
    "report_category_revenue": "category string, category_revenue double",
    "report_customer_sales": "customer_id bigint, first_name string, last_name string, email string, "
    "country string, total_orders bigint, total_spent double, avg_check double, customer_name string",
    "report_country_customers": "country string, country_customers_count bigint",
    "report_time_sales": "year int, month int, monthly_revenue double, avg_order_size double",
    "report_yearly_revenue": "year int, yearly_revenue double",
    "report_store_sales": "store_id bigint, store_name string, city string, country string, "
    "store_revenue double, avg_check double",
    "report_city_revenue": "city string, city_revenue double",
    "report_country_store_revenue": "country string, country_revenue double",
    "report_supplier_sales": "supplier_id bigint, supplier_name string, country string, "
    "supplier_revenue double, avg_product_price double",
    "report_supplier_country_revenue": "country string, country_revenue double",
    "report_product_quality": "product_name string, category string, avg_rating double, "
    "rating_position string, reviews_count bigint, total_quantity bigint, total_revenue double, "
    "rating_sales_relation double",
}

REPORT_TABLES = list(REPORT_DDL)

REPORT_SORT_KEYS: dict[str, list[str]] = {
    "report_product_sales": ["total_revenue"],
    "report_category_revenue": ["category"],
    "report_customer_sales": ["total_spent"],
    "report_country_customers": ["country"],
    "report_time_sales": ["year", "month"],
    "report_yearly_revenue": ["year"],
    "report_store_sales": ["store_revenue"],
    "report_city_revenue": ["city"],
    "report_country_store_revenue": ["country"],
    "report_supplier_sales": ["supplier_revenue"],
    "report_supplier_country_revenue": ["country"],
    "report_product_quality": ["avg_rating"],
}

# What identifies a row of each report.
REPORT_KEYS: dict[str, list[str]] = {
    "report_product_sales": ["product_name", "category"],
    "report_category_revenue": ["category"],
    "report_customer_sales": ["customer_id"],
    "report_country_customers": ["country"],
    "report_time_sales": ["year", "month"],
    "report_yearly_revenue": ["year"],
    "report_store_sales": ["store_id"],
    "report_city_revenue": ["city"],
    "report_country_store_revenue": ["country"],
    "report_supplier_sales": ["supplier_id"],
    "report_supplier_country_revenue": ["country"],
    "report_product_quality": ["product_name", "category"],
}

# Unsigned columns of the report store and their widths in bits.
REPORT_UNSIGNED: dict[str, int] = {
    "customer_id": 64,
    "store_id": 64,
    "supplier_id": 64,
    "total_quantity": 64,
    "reviews_count": 64,
    "total_orders": 64,
    "country_customers_count": 64,
    "year": 16,
    "month": 8,
}


_SIMPLE_TYPES = {
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "string": T.StringType(),
    "double": T.DoubleType(),
    "date": T.DateType(),
    "boolean": T.BooleanType(),
    "timestamp": T.TimestampType(),
}


def type_of(name: str) -> T.DataType:
    """Spark type for one of the simple type names used in this module."""
    m = re.fullmatch(r"decimal\((\d+),(\d+)\)", name)
    if m:
        return T.DecimalType(int(m.group(1)), int(m.group(2)))
    return _SIMPLE_TYPES[name]


def schema_of(ddl_text: str) -> T.StructType:
    """StructType of a flat 'name type, name type' list (all fields nullable)."""
    fields = []
    for part in re.split(r",\s*(?![^()]*\))", ddl_text.strip()):
        name, typ = part.strip().split(" ", 1)
        fields.append(T.StructField(name, type_of(typ.strip()), True))
    return T.StructType(fields)


RAW_SCHEMA = schema_of(RAW_DDL)

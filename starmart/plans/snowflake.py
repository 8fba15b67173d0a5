"""The snowflake model: staging fully normalised into ten tables, without losing a column.

Nine tables hold the distinct tuples of some staging columns; NULL equals NULL,
and a tuple of only NULLs has no row.  A tuple that another table holds is
referred to by key.  Sales keep one row per staging row.  Before a new version is
committed, its stored tables are joined and compared with staging, which also
shows that every reference exists.
"""

from __future__ import annotations

from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.expressions import nulls_last
from starmart.operators.keys import number_rows
from starmart.operators.lookup import lookup_key
from starmart.schemas import RAW_NAMES
from starmart.sources.versioned import VersionedTables


class Reference(NamedTuple):
    """A tuple of own columns, None for one that is always NULL, kept in another table."""

    table: str
    columns: tuple[str | None, ...]


class Entity(NamedTuple):
    key: str
    columns: tuple[str, ...]
    #: Staging columns that the tuples come from; None where a value is always NULL.
    sources: tuple[tuple[str | None, ...], ...]
    references: tuple[Reference, ...] = ()


OF_SALE = ("customer_age", "product_price", "product_quantity", "product_rating", "product_reviews")
PET = ("customer_pet_type", "customer_pet_name", "customer_pet_breed")


def _party(key: str, *references: Reference, also: tuple[str, ...] = ()) -> Entity:
    """An entity of all staging columns that begin like its key."""
    columns = tuple(c for c in RAW_NAMES if c.startswith(key.removesuffix("id")) and c not in OF_SALE) + also
    return Entity(key, columns, (columns,), references)


ENTITIES = {
    "countries": Entity(
        "country_id", ("country",), tuple((f"{p}_country",) for p in ("customer", "seller", "store", "supplier"))
    ),
    "cities": Entity(
        "city_id",
        ("city", "state", "country"),
        (("store_city", "store_state", "store_country"), ("supplier_city", None, "supplier_country")),
        (Reference("countries", ("country",)),),
    ),
    "categories": Entity("category_id", ("category",), (("product_category",),)),
    "pets": Entity("pet_id", PET, (PET,)),
    "customers": _party("customer_id", Reference("countries", ("customer_country",)), Reference("pets", PET)),
    "sellers": _party("seller_id", Reference("countries", ("seller_country",))),
    "stores": _party("store_id", Reference("cities", ("store_city", "store_state", "store_country"))),
    "suppliers": _party("supplier_id", Reference("cities", ("supplier_city", None, "supplier_country"))),
    "products": _party("product_id", Reference("categories", ("product_category",)), also=("pet_category",)),
}
PARTIES = [name for name, e in ENTITIES.items() if len(e.columns) > 3 and name != "pets"]
SNOWFLAKE_TABLES = [*ENTITIES, "sales"]


def _value(column: str | None) -> Column:
    return F.lit(None).cast("string") if column is None else F.col(column)


def tuple_digest(columns: tuple[str | None, ...]) -> Column:
    """Equal for equal tuples, NULLs included; NULL for a tuple of only NULLs."""
    values = F.struct(*[_value(c).alias(f"v{i}") for i, c in enumerate(columns)])
    some = reduce(or_, [_value(c).isNotNull() for c in columns])
    return F.when(some, F.sha2(F.to_json(values, {"ignoreNullFields": "false"}).cast("binary"), 256))


def _members(raw: DataFrame, entity: Entity) -> DataFrame:
    """The distinct tuples of an entity, numbered in their order."""
    parts = [raw.select(*[_value(c).alias(n) for n, c in zip(entity.columns, s)]).distinct() for s in entity.sources]
    rows = parts[0] if len(parts) == 1 else reduce(DataFrame.union, parts).distinct()
    some = reduce(or_, [F.col(c).isNotNull() for c in entity.columns])
    return number_rows(rows.filter(some), nulls_last(*entity.columns), entity.key, distinct=True)


def _referring(rows: DataFrame, references: tuple[Reference, ...], members: dict[str, DataFrame]) -> DataFrame:
    """Replace referenced tuples by their keys."""
    for table, columns in references:
        entity = ENTITIES[table]
        keys = members[table].select(entity.key, tuple_digest(entity.columns).alias("digest"))
        rows = lookup_key(rows.withColumn("tuple_digest", tuple_digest(columns)), keys, [("tuple_digest", "digest")], entity.key)
        rows = rows.drop("tuple_digest")
    return rows.drop(*[c for r in references for c in r.columns if c])


def rejoined(tables: dict[str, DataFrame]) -> DataFrame:
    """The staging rows, put together from the stored tables."""
    whole: dict[str, DataFrame] = {}

    def resolved(rows: DataFrame, references: tuple[Reference, ...]) -> DataFrame:
        for table, columns in references:
            entity = ENTITIES[table]
            named = [F.col(c).alias(own) for c, own in zip(entity.columns, columns) if own]
            rows = rows.join(whole[table].select(entity.key, *named), entity.key, "left").drop(entity.key)
        return rows

    for name, entity in ENTITIES.items():
        whole[name] = resolved(tables[name], entity.references)
    return resolved(tables["sales"], tuple(Reference(name, ENTITIES[name].columns) for name in PARTIES)).select(*RAW_NAMES)


def _content(rows: DataFrame) -> tuple:
    """Number of rows and a sum over their digests, whatever their order."""
    digest = F.xxhash64(F.to_json(F.struct(*RAW_NAMES), {"ignoreNullFields": "false"}))
    return tuple(rows.agg(F.count("*"), F.sum(digest.cast("decimal(38,0)"))).first())


def build_snowflake(raw: DataFrame, root: str) -> dict[str, DataFrame]:
    """Store the ten tables under ``root``, replacing an earlier version, and return them.

    Equal staging rows give equal tables and keys.  Raises ValueError, and keeps
    the earlier version, if the stored tables do not give back staging.
    """
    spark = raw.sparkSession
    store = VersionedTables(spark, root)
    version, folder = store.new_folder()
    members: dict[str, DataFrame] = {}
    for name, entity in ENTITIES.items():
        members[name] = _members(raw, entity)
        _referring(members[name], entity.references, members).write.parquet(f"{folder}/{name}")
    sales = _referring(raw.select(*RAW_NAMES), tuple(Reference(name, ENTITIES[name].columns) for name in PARTIES), members)
    number_rows(sales, nulls_last(*sales.columns), "sale_id").write.parquet(f"{folder}/sales")
    if _content(rejoined({t: spark.read.parquet(f"{folder}/{t}") for t in SNOWFLAKE_TABLES})) != _content(raw):
        raise ValueError(f"the tables stored in {folder} do not give back the staging rows")
    store.commit(version, folder, "staging")
    return store.read(SNOWFLAKE_TABLES)


def table_sizes(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: table_name, row_count."""
    return reduce(
        DataFrame.union, [rows.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count")) for name, rows in tables.items()]
    )

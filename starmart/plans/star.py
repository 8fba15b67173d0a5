"""The star schema: five dimensions and the sales fact, built from staging rows.

Each dimension is described by data (natural key, column mapping), so one
builder serves all of them:

* customer, seller, store and supplier: one row per email, compared exactly;
  all NULL emails form one more row.  Attributes come from the group's row that
  sorts first on the dimension's columns (ascending, NULLs last).
* product: one row per distinct tuple of six attributes (NULL equals NULL).

Surrogate keys run 1..N by natural key, NULLs last, so a rebuild from the same
staging rows gives the same keys.  The fact keeps every staging row, looks up
the five keys with ``=`` (a NULL never matches) and is numbered by its other
eight columns.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from starmart.functions.expressions import nulls_last
from starmart.operators.dedup import first_row_per_key
from starmart.operators.keys import number_rows
from starmart.operators.lookup import BROADCAST_MAX_BYTES, BROADCAST_MAX_ROWS, lookup_key
from starmart.schemas import STAR_DDL, STAR_TABLES, schema_of
from starmart.session import new_work_dir, remove_made, work_root
from starmart.sources.tables import fingerprint, read_raw


@dataclass(frozen=True)
class Dimension:
    name: str
    key: str
    natural: str  # dimension column holding the natural key
    columns: tuple[tuple[str, str], ...]  # (dimension column, staging column), in table order
    by_email: bool = True

    @property
    def attrs(self) -> list[str]:
        return [c for c, _ in self.columns]

    def staging_column(self, dim_col: str) -> str:
        return dict(self.columns)[dim_col]


CUSTOMER = Dimension(
    "dim_customer",
    "customer_id",
    "email",
    (
        ("first_name", "customer_first_name"),
        ("last_name", "customer_last_name"),
        ("age", "customer_age"),
        ("email", "customer_email"),
        ("country", "customer_country"),
        ("postal_code", "customer_postal_code"),
    ),
)
SELLER = Dimension(
    "dim_seller",
    "seller_id",
    "email",
    (
        ("first_name", "seller_first_name"),
        ("last_name", "seller_last_name"),
        ("email", "seller_email"),
        ("country", "seller_country"),
        ("postal_code", "seller_postal_code"),
    ),
)
PRODUCT = Dimension(
    "dim_product",
    "product_id",
    "",
    (
        ("product_name", "product_name"),
        ("category", "product_category"),
        ("price", "product_price"),
        ("stock_quantity", "product_quantity"),
        ("review_rating", "product_rating"),
        ("review_comment", "product_description"),
    ),
    by_email=False,
)
STORE = Dimension(
    "dim_store",
    "store_id",
    "email",
    (
        ("store_name", "store_name"),
        ("location", "store_location"),
        ("city", "store_city"),
        ("state", "store_state"),
        ("country", "store_country"),
        ("phone", "store_phone"),
        ("email", "store_email"),
    ),
)
SUPPLIER = Dimension(
    "dim_supplier",
    "supplier_id",
    "email",
    (
        ("supplier_name", "supplier_name"),
        ("contact_name", "supplier_contact"),
        ("country", "supplier_country"),
        ("email", "supplier_email"),
        ("phone", "supplier_phone"),
    ),
)

DIMENSIONS: dict[str, Dimension] = {
    d.name: d for d in (CUSTOMER, SELLER, PRODUCT, STORE, SUPPLIER)
}

FACT_MEASURES = (("sale_date", "sale_date"), ("quantity", "sale_quantity"), ("total_price", "sale_total_price"))
FACT_ORDER = [
    "customer_id",
    "seller_id",
    "product_id",
    "store_id",
    "supplier_id",
    "sale_date",
    "quantity",
    "total_price",
]


def dimension_members(raw: DataFrame, dim: Dimension) -> DataFrame:
    """The dimension's rows without keys: one per natural key (or distinct tuple)."""
    projected = raw.select(*[F.col(s).alias(c) for c, s in dim.columns])
    if dim.by_email:
        return first_row_per_key(projected, [dim.natural], dim.attrs)
    return projected.distinct()


def dimension_order(dim: Dimension) -> list:
    """Order of surrogate keys: natural key (or the six product attributes), NULLs last."""
    return nulls_last(*([dim.natural] if dim.by_email else dim.attrs))


def build_dimension(raw: DataFrame, dim: Dimension, folder: str | None = None) -> DataFrame:
    """The dimension with dense keys 1..N by natural key."""
    return number_rows(dimension_members(raw, dim), dimension_order(dim), dim.key, distinct=True, folder=folder)


def lookup_dimension_keys(facts: DataFrame, dims: dict[str, DataFrame], **lookup_opts) -> DataFrame:
    """Attach the five surrogate keys to staging rows by natural-key equality.

    One task may hold all broadcast dimensions at once, so they share the limits of a single lookup.
    """
    shared = {
        "max_broadcast_rows": BROADCAST_MAX_ROWS // len(DIMENSIONS),
        "max_broadcast_bytes": BROADCAST_MAX_BYTES // len(DIMENSIONS),
    }
    out = facts
    # The largest comes last: should it need a shuffle, the columns of the others are no longer carried along.
    for dim in (SELLER, STORE, SUPPLIER, PRODUCT, CUSTOMER):
        if dim.by_email:
            pairs = [(dim.staging_column(dim.natural), dim.natural)]
        else:
            pairs = [(s, c) for c, s in dim.columns]
        out = lookup_key(out, dims[dim.name], pairs, dim.key, keys_from=facts, **shared | lookup_opts)
    return out


def fact_rows(raw: DataFrame, dims: dict[str, DataFrame], keep: tuple[str, ...] = (), **lookup_opts) -> DataFrame:
    """Fact rows (one per staging row, keys looked up), before numbering; ``keep`` names columns carried along."""
    emails = [d.staging_column(d.natural) for d in DIMENSIONS.values() if d.by_email]
    needed = emails + [s for _, s in PRODUCT.columns] + [s for _, s in FACT_MEASURES]
    looked_up = lookup_dimension_keys(raw.select(*needed, *keep), dims, **lookup_opts)
    return looked_up.select(
        "customer_id",
        "seller_id",
        "product_id",
        "store_id",
        "supplier_id",
        *[F.col(s).alias(c) for c, s in FACT_MEASURES],
        *keep,
    )


def build_fact(
    raw: DataFrame, dims: dict[str, DataFrame], keep: tuple[str, ...] = (), folder: str | None = None, **lookup_opts
) -> DataFrame:
    """The sales fact, numbered 1..N by its other eight columns (NULLs last)."""
    rows = fact_rows(raw, dims, keep, **lookup_opts)
    return number_rows(rows, nulls_last(*FACT_ORDER, *keep), "fact_id", folder=folder)


def conform_star_table(df: DataFrame, table: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """The table's declared columns and types, then the columns named by ``keep``."""
    schema = schema_of(STAR_DDL[table])
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields], *keep)


def write_star(raw: DataFrame, target: str, keep: tuple[str, ...] = (), **lookup_opts) -> dict[str, DataFrame]:
    """Build and store the five dimensions, then the fact, replacing earlier contents.

    Dimensions are stored first and the fact looks keys up in the stored
    dimensions, as a database-backed star would.  ``keep`` names staging columns
    that the fact carries after its own.
    """
    spark = raw.sparkSession
    numbering = new_work_dir(spark, "numbering")

    def store(dim: Dimension) -> None:
        numbered = build_dimension(raw, dim, f"{numbering}/{dim.name}")
        conform_star_table(numbered, dim.name).write.mode("overwrite").parquet(
            f"{target}/{dim.name}"
        )

    # The dimensions are independent and each is far smaller than the fact:
    # submitting their jobs together keeps the cluster busy instead of running
    # five short, narrow builds one after another.
    with ThreadPoolExecutor(max_workers=len(DIMENSIONS)) as pool:
        for done in [pool.submit(store, dim) for dim in DIMENSIONS.values()]:
            done.result()
    dims = {name: spark.read.parquet(f"{target}/{name}") for name in DIMENSIONS}
    fact = build_fact(raw, dims, keep, f"{numbering}/fact_sales", **lookup_opts)
    conform_star_table(fact, "fact_sales", keep).write.mode("overwrite").parquet(f"{target}/fact_sales")
    remove_made(spark, numbering)
    return read_star(spark, target)


def read_star(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {t: spark.read.parquet(f"{folder}/{t}") for t in STAR_TABLES}


# ---------------------------------------------------------------------------
# One stored star per staging input and session work folder.

_FOLDERS: dict[tuple[str, str], str] = {}


def star_for(spark: SparkSession, source_dir: str, table: str = "raw_data") -> dict[str, DataFrame]:
    """The star built from ``<source_dir>/<table>.parquet``, built once and then reused.

    A changed table has another fingerprint, and so gets a new star.  The star
    is stored under the session's work folder; a small manifest written
    last marks it complete, so an interrupted build is never read.
    """
    src = f"{source_dir.rstrip('/')}/{table}.parquet"
    root = work_root(spark)
    key = (root, fingerprint(spark, [src]))
    if key in _FOLDERS:
        return read_star(spark, _FOLDERS[key])
    base = f"{root}/starmart/star-{key[1]}"
    manifest = f"{base}/_manifest"
    try:
        folder = spark.read.parquet(manifest).first()["folder"]
        star = read_star(spark, folder)
    except AnalysisException:
        import uuid

        folder = f"{base}/run-{uuid.uuid4().hex}"
        star = write_star(read_raw(spark, source_dir, table), folder)
        spark.createDataFrame([(folder,)], "folder string").coalesce(1).write.mode(
            "overwrite"
        ).parquet(manifest)
    _FOLDERS[key] = folder
    return star


def star_folder_for(spark: SparkSession, source_dir: str, table: str = "raw_data") -> str:
    """Folder of the stored star built from ``<source_dir>/<table>.parquet`` (built if needed)."""
    star_for(spark, source_dir, table)
    src = f"{source_dir.rstrip('/')}/{table}.parquet"
    return _FOLDERS[(work_root(spark), fingerprint(spark, [src]))]

"""Entry points: each takes a SparkSession and the folder holding the source tables.

A job reads ``raw_data`` (and, where it compares batches, ``raw_data_delta`` or
the delivered ``csv_lines``) from that folder and returns its result as a
DataFrame.  Jobs that need the star share one stored star per input (see
``starmart.plans.star.star_for``), the way report jobs read a warehouse that a
star job stored earlier.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.plans import analytics as A
from starmart.plans import batches as B
from starmart.plans import checks as C
from starmart.plans import corrections as CO
from starmart.plans import customers as CU
from starmart.plans import deliveries as D
from starmart.plans import dependencies as DEP
from starmart.plans import graph_export as G
from starmart.plans import history as H
from starmart.plans import incremental as INC
from starmart.plans import ingest as I
from starmart.plans import reports as R
from starmart.plans import report_export as RE
from starmart.plans import report_refresh as RR
from starmart.plans import report_store as RS
from starmart.plans import return_forecast as RF
from starmart.plans import snowflake as SF
from starmart.plans import staging as S
from starmart.plans import warehouse as W
from starmart.plans.star import star_folder_for, star_for
from starmart.schemas import STAR_TABLES
from starmart.session import new_work_dir
from starmart.sources.tables import read_raw, read_table


def _star(spark: SparkSession, source_dir: str):
    return star_for(spark, source_dir)


# ------------------------------------------------------------------ star tables


def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    return _star(spark, source_dir)["dim_customer"]


def dim_seller(spark: SparkSession, source_dir: str) -> DataFrame:
    return _star(spark, source_dir)["dim_seller"]


def dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    return _star(spark, source_dir)["dim_product"]


def dim_store(spark: SparkSession, source_dir: str) -> DataFrame:
    return _star(spark, source_dir)["dim_store"]


def dim_supplier(spark: SparkSession, source_dir: str) -> DataFrame:
    return _star(spark, source_dir)["dim_supplier"]


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return _star(spark, source_dir)["fact_sales"]


# ------------------------------------------------------------------ reports


def _stored_report(spark: SparkSession, table: str, report: DataFrame) -> DataFrame:
    """Store a report in the order of its declared sort key and return what is stored."""
    folder = new_work_dir(spark, table)
    RS.write_sorted(report, folder, table)
    return spark.read.parquet(folder).orderBy(*RS.sort_columns(table))  # files are not read in order


def report_product_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored_report(spark, "report_product_sales", R.report_product_sales(_star(spark, source_dir)))


def report_category_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored_report(spark, "report_category_revenue", R.report_category_revenue(_star(spark, source_dir)))


def report_customer_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored_report(spark, "report_customer_sales", R.report_customer_sales(_star(spark, source_dir)))


def report_country_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored_report(spark, "report_country_customers", R.report_country_customers(_star(spark, source_dir)))


def report_time_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored_report(spark, "report_time_sales", R.report_time_sales(_star(spark, source_dir)))


def report_yearly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored_report(spark, "report_yearly_revenue", R.report_yearly_revenue(_star(spark, source_dir)))


def report_store_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored_report(spark, "report_store_sales", R.report_store_sales(_star(spark, source_dir)))


def report_city_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored_report(spark, "report_city_revenue", R.report_city_revenue(_star(spark, source_dir)))


def report_country_store_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored_report(spark, "report_country_store_revenue", R.report_country_store_revenue(_star(spark, source_dir)))


def report_supplier_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored_report(spark, "report_supplier_sales", R.report_supplier_sales(_star(spark, source_dir)))


def report_supplier_country_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored_report(spark, "report_supplier_country_revenue", R.report_supplier_country_revenue(_star(spark, source_dir)))


def report_product_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored_report(spark, "report_product_quality", R.report_product_quality(_star(spark, source_dir)))


# ------------------------------------------------------------------ analyses over the star


def top_products_by_units(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.top_products_by_units(_star(spark, source_dir))


def product_review_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.product_review_summary(_star(spark, source_dir), read_raw(spark, source_dir))


def most_reviewed_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.most_reviewed_products(_star(spark, source_dir), read_raw(spark, source_dir))


def revenue_period_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.revenue_period_comparison(_star(spark, source_dir))


def yearly_revenue_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.yearly_revenue_comparison(_star(spark, source_dir))


def product_rating_extremes(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.product_rating_extremes(_star(spark, source_dir))


def rating_sales_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.rating_sales_correlation(_star(spark, source_dir))


def rating_sales_regression(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.rating_sales_regression(_star(spark, source_dir))


def customer_avg_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.customer_avg_check(_star(spark, source_dir))


def store_avg_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.store_avg_check(_star(spark, source_dir))


def supplier_avg_price(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.supplier_avg_price(_star(spark, source_dir))


# ------------------------------------------------------------------ staging analyses

def staging_smoke_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.staging_smoke_preview(read_raw(spark, source_dir))


def staging_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.staging_profile(read_raw(spark, source_dir))


def duplicate_sale_records(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.duplicate_sale_records(read_raw(spark, source_dir))


def customer_email_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.customer_email_conflicts(read_raw(spark, source_dir))


def column_dependencies(spark: SparkSession, source_dir: str) -> DataFrame:
    return DEP.column_dependencies(read_raw(spark, source_dir))


# ------------------------------------------------------------------ a new batch against staging


def late_sales_in_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    return B.late_sales_in_batch(read_raw(spark, source_dir), read_raw(spark, source_dir, "raw_data_delta"))


def customer_attribute_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return B.customer_attribute_changes(
        read_raw(spark, source_dir), read_raw(spark, source_dir, "raw_data_delta")
    )


# ------------------------------------------------------------------ analytics


def approx_distinct_customers_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.approx_distinct_customers_by_country(read_raw(spark, source_dir))


def approx_monthly_active_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.approx_monthly_active_customers(read_raw(spark, source_dir))


def approx_check_quantiles_by_store(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.approx_check_quantiles_by_store(read_raw(spark, source_dir))


def approx_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.approx_top_products(read_raw(spark, source_dir))


def product_pair_affinity(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.product_pair_affinity(read_raw(spark, source_dir))


def category_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.category_monthly_revenue(_star(spark, source_dir))


def cumulative_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.cumulative_monthly_revenue(_star(spark, source_dir))


def customer_country_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.customer_country_revenue(_star(spark, source_dir))


def seller_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.seller_sales(_star(spark, source_dir))


def customer_rfm(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.customer_rfm(_star(spark, source_dir))


def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.customer_segments(_star(spark, source_dir))


def monthly_revenue_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.monthly_revenue_forecast(_star(spark, source_dir))


# ------------------------------------------------------------------ delivered CSV files


def _csv_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "csv_lines")


def csv_load_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the delivered files into a fresh staging table; rejected files add no rows."""
    staged, _ = I.load_staging(_csv_lines(spark, source_dir), new_work_dir(spark, "staging"))
    return staged


def csv_record_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every bad record with its first line and first reason; the raw text is stored too."""
    target = new_work_dir(spark, "quarantine")
    I.quarantine(_csv_lines(spark, source_dir)).write.parquet(target)
    return spark.read.parquet(target).select("file_name", "line_no", "column_name", "reason")


def csv_type_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return I.type_violations(_csv_lines(spark, source_dir))


def csv_file_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return I.file_report(_csv_lines(spark, source_dir))


def csv_malformed_line_positions(spark: SparkSession, source_dir: str) -> DataFrame:
    return I.line_positions(_csv_lines(spark, source_dir))


def csv_rejection_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the delivered files in four loads, in order of arrival; the log of rejected files."""
    deliveries = D.Deliveries(spark, new_work_dir(spark, "deliveries"))
    for lines in D.by_arrival(_csv_lines(spark, source_dir), 4):
        deliveries.load(lines)
    return deliveries.rejected()


def delivery_withdrawal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fill a warehouse from the delivered files, withdraw the earliest; the customers that remain."""
    house = CO.DeliveryWarehouse(spark, new_work_dir(spark, "warehouse"))
    house.run(_csv_lines(spark, source_dir))
    if first := house.earliest_file():
        house.withdraw([first])
    return CO.customers_with_sales(house.star())


def staging_truncate_reload(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the same files twice into one staging table; it ends as after one load."""
    root = new_work_dir(spark, "staging")
    lines = _csv_lines(spark, source_dir)
    I.load_staging(lines, root)
    staged, _ = I.load_staging(lines, root)
    return staged


# ------------------------------------------------------------------ integrity checks of the star


def check_primary_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.primary_key_check(_star(spark, source_dir))


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.foreign_key_check(_star(spark, source_dir))


def star_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.reconciliation(read_raw(spark, source_dir), _star(spark, source_dir))


def null_key_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.null_key_impact(_star(spark, source_dir))


# ------------------------------------------------------------------ the warehouse run and its stores


def star_schema_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and store the star from staging; rows of each stored table."""
    house = W.Warehouse(spark, new_work_dir(spark, "warehouse"))
    house.build_star(read_raw(spark, source_dir), source=source_dir)
    return house.audit()


def report_suite_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the twelve reports from the stored star and store them; rows of each."""
    house = W.Warehouse(spark, new_work_dir(spark, "warehouse"))
    house.publish_reports(_star(spark, source_dir), source=source_dir)
    return house.audit()


def warehouse_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered files to staging, star and reports; rows of the 19 stored tables."""
    house = W.Warehouse(spark, new_work_dir(spark, "warehouse"))
    return house.run(lines=_csv_lines(spark, source_dir), source=source_dir)


def load_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Star and reports stored from the staging table; rows of the 19 stored tables."""
    house = W.Warehouse(spark, new_work_dir(spark, "warehouse"))
    return house.run(stages=("star", "reports"), staging=read_raw(spark, source_dir), source=source_dir)


def schema_reset(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fill a warehouse, then empty it: rows before and after, and columns, of its 19 tables."""
    house = W.Warehouse(spark, new_work_dir(spark, "warehouse"))
    house.copy_staging(read_raw(spark, source_dir), source=source_dir)
    before = house.run(stages=("star", "reports")).withColumnRenamed("row_count", "rows_before")
    house.reset()
    after = house.audit().withColumnRenamed("row_count", "rows_after")
    columns = [(name, ",".join(table.columns)) for name, table in house.tables().items()]
    return before.join(after, "table_name").join(
        spark.createDataFrame(columns, "table_name string, column_names string"), "table_name"
    )


def personal_data_erasure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fill a warehouse, then erase customers who stopped buying two years ago; staging afterwards."""
    house = W.Warehouse(spark, new_work_dir(spark, "warehouse"))
    house.copy_staging(read_raw(spark, source_dir))
    house.run(stages=("star", "reports"))
    CO.erase_expired_customers(house)
    return house.staging()


def report_store_publish(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the twelve reports to a store without NULLs: rows built, published, held back."""
    return RS.publish_to_store(RS.build_reports(_star(spark, source_dir)), new_work_dir(spark, "report-store"))


def sorted_report_write(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the twelve reports sorted; per report, whether storage order follows its key."""
    house = W.Warehouse(spark, new_work_dir(spark, "warehouse"))
    house.publish_reports(_star(spark, source_dir), source=source_dir)
    return W.sorted_storage(spark, house.folder("reports"))


def conform_report_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Values of the twelve reports that the non-nullable, unsigned report store refuses."""
    return RS.type_violations(RS.build_reports(_star(spark, source_dir)))


def report_invariants(spark: SparkSession, source_dir: str) -> DataFrame:
    """The consistency laws between staging, star and reports, each with whether it holds."""
    star = _star(spark, source_dir)
    return W.invariants(read_raw(spark, source_dir), star, RS.build_reports(star))


# ------------------------------------------------------------------ growing the star


def incremental_star_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the new batch into the stored star; the merged customers, new rows flagged."""
    base = star_folder_for(spark, source_dir)
    star = INC.AppendOnlyStar(spark, new_work_dir(spark, "incremental"))
    star.seed({t: f"{base}/{t}" for t in STAR_TABLES})
    star.merge(read_raw(spark, source_dir, "raw_data_delta"))
    return star.table("dim_customer", flag_added=True)


def customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the history of customer details from staging, then merge the new batch into it."""
    history = H.CustomerHistory(spark, new_work_dir(spark, "customer-history"))
    history.merge(read_raw(spark, source_dir))
    history.merge(read_raw(spark, source_dir, "raw_data_delta"))
    return history.periods()


def incremental_report_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the reports, merge the new batch into the star and refresh them; what changed in each."""
    base, root = star_folder_for(spark, source_dir), new_work_dir(spark, "refresh")
    star = INC.AppendOnlyStar(spark, f"{root}/star")
    star.seed({t: f"{base}/{t}" for t in STAR_TABLES})
    reports = RR.StoredReports(spark, f"{root}/reports", star)
    reports.refresh()
    star.merge(read_raw(spark, source_dir, "raw_data_delta"))
    return reports.refresh()


# ------------------------------------------------------------------ customers, seasons, exports


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return CU.cohort_retention(_star(spark, source_dir))


def customer_identity_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the map from customers to masters beside the star, which stays as it is."""
    target = new_work_dir(spark, "customer-identities")
    CU.identity_map(_star(spark, source_dir)["dim_customer"]).write.parquet(target)
    return spark.read.parquet(target)


def product_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    return CU.product_recommendations(_star(spark, source_dir))


def customer_return_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store each customer's probability to buy again within 90 days, and beside it how good the forecast is."""
    target = new_work_dir(spark, "return-forecast")
    forecast, quality = RF.return_forecast(_star(spark, source_dir))
    forecast.write.parquet(f"{target}/forecast")
    spark.createDataFrame([(quality,)], "pairs_ranked_right double").write.parquet(f"{target}/quality")
    return spark.read.parquet(f"{target}/forecast")


def revenue_seasonality(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.revenue_seasonality(_star(spark, source_dir))


def report_document_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the twelve reports as JSON documents; returns the documents written."""
    return RE.export_documents(RS.build_reports(_star(spark, source_dir)), new_work_dir(spark, "report-documents"))


def snowflake_schema_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store staging fully normalised in ten tables; returns their sizes."""
    return SF.table_sizes(SF.build_snowflake(read_raw(spark, source_dir), new_work_dir(spark, "snowflake")))


def sales_graph_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the star as nodes and relationships; returns the relationships."""
    return G.export_graph(_star(spark, source_dir), new_work_dir(spark, "sales-graph"))

"""All sales reports made anew from one state of the purchases and published together."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.plans import analytics as A
from ledgerlens.plans.feed import write_merged_feed
from ledgerlens.session import job_folder
from ledgerlens.sources.tables import read_table
from ledgerlens.sources.writes import latest_version, new_version, write_bucketed

REPORTS = (
    A.top_sellers, A.customer_avg_ticket, A.low_stock, A.recent_sales, A.customers_without_purchases, A.avg_units_per_purchase,
    A.top_products, A.monthly_sales, A.customers_per_seller, A.sales_by_weekday, A.big_spenders, A.avg_purchase_gap, A.unsold_products,
    A.seller_month_ranking, A.peak_hours, A.seller_conversion, A.monthly_regulars, A.hourly_avg_ticket, A.realised_prices,
    A.sales_by_year_month, A.above_average_customers, A.purchase_frequency, A.product_growth, A.amount_bands, A.seller_repeat_rate,
    A.customer_lifespan, A.bought_together, A.sales_by_day_of_month, A.seller_ticket_stats, A.cohort_retention, A.price_dispersion,
    A.sales_by_season, A.cancellation_rate, A.sales_by_category, A.top_customers_by_category, A.sales_by_age_band, A.top_products_by_region,
    A.sales_by_payment_method, A.seller_growth,
)
#: Reports written side by side; each is a job of its own.
AT_ONCE = 4
SUMMARY = "report string, rows_written bigint"


def refresh_sales_reports(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Merge the purchase feed, then write every sales report from the merged purchases; one row per report.

    The merged purchases are stored once, in buckets by ``purchase_id``, so no report
    exchanges them again to count each purchase once. Everything goes to a new version
    under ``output``. Its summary is written last and makes it the current one: readers
    see all old reports or all new ones (``current_report``), also if a run stops halfway.
    """
    root = output or job_folder(spark, "sales_reports")
    version = new_version()
    folder = f"{root}/tables/{version}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    merged = write_merged_feed(spark, tables_dir, folder, lambda purchases: write_bucketed(
        purchases, "merged_purchases", "purchase_id", buckets, f"{folder}/purchases"))
    tables = {name: read_table(spark, tables_dir, name) for name in ("sellers", "customers", "products")} | {"purchases": merged}

    def write(report) -> tuple[str, int]:
        path = f"{folder}/{report.__name__}"
        report(spark, tables).write.parquet(path)
        return report.__name__, spark.read.parquet(path).count()

    with ThreadPoolExecutor(AT_ONCE) as pool:
        written = list(pool.map(write, REPORTS))
    summary = f"{root}/published/{version}"
    spark.createDataFrame(written, SUMMARY).coalesce(1).write.parquet(summary)
    return spark.read.schema(SUMMARY).parquet(summary)


def current_report(spark: SparkSession, output: str, report: str) -> DataFrame | None:
    """A report as last published under ``output``; None before the first time."""
    published = latest_version(spark, f"{output}/published")
    return published and spark.read.parquet(f"{output}/tables/{published.rsplit('/', 1)[1]}/{report}")

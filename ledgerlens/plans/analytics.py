"""Runnable analytics jobs: each loads the tables it needs from a folder of
Parquet tables and runs one report with its standard parameters.

Every job takes ``(spark, tables_dir)`` and returns a lazy DataFrame, so a
caller decides whether to show, collect or write the result. In place of the
folder it also takes the tables themselves, as a dictionary by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import customers as C
from ledgerlens.operators import products as P
from ledgerlens.operators import sales as S
from ledgerlens.operators import sellers as V
from ledgerlens.sources.tables import read_table

# Reference date of the reports that look back from "today".
AS_OF = "2024-12-31"


def _t(spark: SparkSession, tables_dir: str | dict[str, DataFrame], name: str) -> DataFrame:
    return tables_dir[name] if isinstance(tables_dir, dict) else read_table(spark, tables_dir, name)


def top_sellers(spark, tables_dir):
    """The ``n`` seller names with the highest revenue, with their purchase counts."""
    return V.top_sellers(_t(spark, tables_dir, "purchases"), _t(spark, tables_dir, "sellers"), n=5)


def customer_avg_ticket(spark, tables_dir):
    """Average purchase amount per customer name (customers sharing a name merge)."""
    return C.customer_avg_ticket(_t(spark, tables_dir, "purchases"), _t(spark, tables_dir, "customers"))


def low_stock(spark, tables_dir):
    """Product rows with stock strictly below ``below`` (NULL stock never qualifies)."""
    return P.low_stock(_t(spark, tables_dir, "products"), below=10)


def recent_sales(spark, tables_dir):
    """Purchases and revenue since midnight ``days`` days before ``as_of``."""
    return S.recent_sales(_t(spark, tables_dir, "purchases"), as_of=AS_OF, days=30)


def customers_without_purchases(spark, tables_dir):
    """Customers whose id appears in no purchase."""
    return C.customers_without_purchases(_t(spark, tables_dir, "customers"), _t(spark, tables_dir, "purchases"))


def avg_units_per_purchase(spark, tables_dir):
    """Mean quantity per purchase line, two places, halves away from zero."""
    return S.avg_units_per_purchase(_t(spark, tables_dir, "purchases"))


def top_products(spark, tables_dir):
    """The ``n`` product names with the highest revenue, with units sold."""
    return P.top_products(_t(spark, tables_dir, "purchases"), _t(spark, tables_dir, "products"), n=10)


def monthly_sales(spark, tables_dir):
    """Purchases and revenue per calendar month, newest month first."""
    return S.monthly_sales(_t(spark, tables_dir, "purchases"))


def customers_per_seller(spark, tables_dir):
    """Distinct assigned customers per seller name; names with none show 0."""
    return V.customers_per_seller(_t(spark, tables_dir, "sellers"), _t(spark, tables_dir, "customers"))


def sales_by_weekday(spark, tables_dir):
    """Purchases and revenue per weekday, 0 for Sunday to 6 for Saturday."""
    return S.sales_by_weekday(_t(spark, tables_dir, "purchases"))


def big_spenders(spark, tables_dir):
    """Customer names whose total spending is strictly above ``above``."""
    return C.big_spenders(_t(spark, tables_dir, "purchases"), _t(spark, tables_dir, "customers"), above=5000)


def avg_purchase_gap(spark, tables_dir):
    """Mean time between a customer's consecutive purchases, per customer name."""
    return C.avg_purchase_gap(_t(spark, tables_dir, "purchases"), _t(spark, tables_dir, "customers"))


def unsold_products(spark, tables_dir):
    """Product rows whose id appears in no purchase, whatever its status."""
    return P.unsold_products(_t(spark, tables_dir, "products"), _t(spark, tables_dir, "purchases"))


def seller_month_ranking(spark, tables_dir):
    """Purchases and revenue per seller name since the first day of ``as_of``'s month."""
    return V.seller_month_ranking(_t(spark, tables_dir, "purchases"), _t(spark, tables_dir, "sellers"),
                                  as_of=AS_OF)


def peak_hours(spark, tables_dir):
    """Purchases and revenue per hour of the wall-clock time, busiest first."""
    return S.peak_hours(_t(spark, tables_dir, "purchases"))


def seller_conversion(spark, tables_dir):
    """Purchases credited per assigned customer, per seller name."""
    return V.seller_conversion(_t(spark, tables_dir, "sellers"), _t(spark, tables_dir, "customers"),
                               _t(spark, tables_dir, "purchases"))


def monthly_regulars(spark, tables_dir):
    """Customers active in exactly ``months`` distinct calendar months since ``as_of`` minus ``months`` months (no upper bound)."""
    return C.monthly_regulars(_t(spark, tables_dir, "purchases"), _t(spark, tables_dir, "customers"),
                              as_of=AS_OF, months=6)


def hourly_avg_ticket(spark, tables_dir):
    """Average purchase amount and purchases per hour of day."""
    return S.hourly_avg_ticket(_t(spark, tables_dir, "purchases"))


def realised_prices(spark, tables_dir):
    """Realised unit price against list price, per (product name, unit price)."""
    return P.realised_prices(_t(spark, tables_dir, "purchases"), _t(spark, tables_dir, "products"))


def sales_by_year_month(spark, tables_dir):
    """Purchases and revenue per (year, month number), chronological."""
    return S.sales_by_year_month(_t(spark, tables_dir, "purchases"))


def above_average_customers(spark, tables_dir):
    """Customer names whose total is strictly above the mean single purchase."""
    return C.above_average_customers(_t(spark, tables_dir, "purchases"), _t(spark, tables_dir, "customers"))


def purchase_frequency(spark, tables_dir):
    """Purchases per customer name since ``as_of`` minus ``months`` months, and per month."""
    return C.purchase_frequency(_t(spark, tables_dir, "purchases"), _t(spark, tables_dir, "customers"),
                                as_of=AS_OF, months=3)


def product_growth(spark, tables_dir):
    """Product months whose units beat the product's previous month with sales."""
    return P.product_growth(_t(spark, tables_dir, "purchases"), _t(spark, tables_dir, "products"))


def amount_bands(spark, tables_dir):
    """Purchases and distinct buyers per amount band; upper edges are inclusive."""
    return S.amount_bands(_t(spark, tables_dir, "purchases"), edges=(100, 500, 1000))


def seller_repeat_rate(spark, tables_dir):
    """Per seller row, the share of its buyers who bought more than once anywhere."""
    return V.seller_repeat_rate(_t(spark, tables_dir, "purchases"), _t(spark, tables_dir, "sellers"))


def customer_lifespan(spark, tables_dir):
    """First and last purchase per customer name with more than one purchase."""
    return C.customer_lifespan(_t(spark, tables_dir, "purchases"), _t(spark, tables_dir, "customers"))


def bought_together(spark, tables_dir):
    """The ``n`` product pairs bought most often in the same basket."""
    return P.bought_together(_t(spark, tables_dir, "purchases"), _t(spark, tables_dir, "products"), n=10)


def sales_by_day_of_month(spark, tables_dir):
    """Purchases, revenue and average ticket per day of the month."""
    return S.sales_by_day_of_month(_t(spark, tables_dir, "purchases"))


def seller_ticket_stats(spark, tables_dir):
    """Purchase count, average, smallest and largest amount per seller name."""
    return V.seller_ticket_stats(_t(spark, tables_dir, "purchases"), _t(spark, tables_dir, "sellers"))


def cohort_retention(spark, tables_dir):
    """Customers per first-purchase month and how many bought in a later month."""
    return S.cohort_retention(_t(spark, tables_dir, "purchases"))


def price_dispersion(spark, tables_dir):
    """Spread of realised unit prices per product name with more than ``more_than`` purchases."""
    return P.price_dispersion(_t(spark, tables_dir, "purchases"), _t(spark, tables_dir, "products"),
                              more_than=5)


def sales_by_season(spark, tables_dir):
    """Purchases, average ticket and revenue per southern-hemisphere season."""
    return S.sales_by_season(_t(spark, tables_dir, "purchases"))


def cancellation_rate(spark, tables_dir):
    """Cancelled share per customer name with at least ``at_least`` purchases."""
    return C.cancellation_rate(_t(spark, tables_dir, "purchases"), _t(spark, tables_dir, "customers"),
                               at_least=5, cancelled="cancelado")


def sales_by_category(spark, tables_dir):
    """Purchases, units, average ticket and revenue per product category."""
    return P.sales_by_category(_t(spark, tables_dir, "purchases"), _t(spark, tables_dir, "products"))


def top_customers_by_category(spark, tables_dir):
    """In each product category, the customer names with the most purchases, ties kept."""
    return C.top_customers_by_category(_t(spark, tables_dir, "purchases"), _t(spark, tables_dir, "customers"),
                                       _t(spark, tables_dir, "products"))


def sales_by_age_band(spark, tables_dir):
    """Buyers, purchases, average ticket and revenue per customer age band."""
    return C.sales_by_age_band(_t(spark, tables_dir, "purchases"), _t(spark, tables_dir, "customers"))


def top_products_by_region(spark, tables_dir):
    """The ``k`` most purchased product names in each customer region, ties kept."""
    return P.top_products_by_region(_t(spark, tables_dir, "purchases"), _t(spark, tables_dir, "customers"),
                                    _t(spark, tables_dir, "products"), k=3)


def sales_by_payment_method(spark, tables_dir):
    """Purchases, average ticket, revenue and distinct buyers per payment method."""
    return S.sales_by_payment_method(_t(spark, tables_dir, "purchases"))


def approx_buyers_per_payment_method(spark, tables_dir):
    """Exact purchases and revenue with an estimated distinct-buyer count, in one pass."""
    return S.approx_buyers_per_payment_method(_t(spark, tables_dir, "purchases"))


def seller_growth(spark, tables_dir):
    """Month-on-month revenue change per seller against its previous month with sales."""
    return V.seller_growth(_t(spark, tables_dir, "purchases"), _t(spark, tables_dir, "sellers"))

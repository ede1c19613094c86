"""The two-phase product load.

Phase one stores the complete, priced listings as a new products table. Phase
two widens the table with a load-date column and appends the listings that are
complete except for their price, stamped with that date. `two_phase_load`
runs whichever phases a table still lacks, so it also resumes after a stop.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estuary.operators import tables
from estuary.operators.sql import create_table_as_select
from estuary.plans.common import load
from estuary.schemas import PRODUCT_COLUMNS, PRODUCT_REQUIRED
from estuary.session import fresh_path

PRODUCTS = "raw.products"
LOAD_DATE = "updated_at"


def _present(cols: list[str]):
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def complete_unpriced(listings: DataFrame, as_of: dt.date) -> DataFrame:
    """Phase-two rows: required columns present, price missing, stamped with `as_of`."""
    return listings.where(_present(PRODUCT_REQUIRED) & F.col("price").isNull()).select(
        *PRODUCT_COLUMNS, F.lit(as_of).cast("date").alias(LOAD_DATE)
    )


def today_utc() -> dt.date:
    """The run's date in UTC, fixed once per run so every row gets the same one."""
    return dt.datetime.now(dt.timezone.utc).date()


# Phase one as SQL: the listings that carry every required column and a price.
PHASE_ONE_QUERY = """
SELECT uniq_id, product_name, manufacturer, price, number_available_in_stock,
       amazon_category_and_sub_category, description, sellers
FROM {listings}
WHERE uniq_id IS NOT NULL AND price IS NOT NULL
  AND description IS NOT NULL AND number_available_in_stock IS NOT NULL
"""


def create_products(listings: DataFrame, table: str = PRODUCTS) -> DataFrame:
    """Phase one: create `table` from complete priced listings; fail if it exists."""
    spark = listings.sparkSession
    return create_table_as_select(
        spark, PHASE_ONE_QUERY, table, views={"listings": listings}, location=fresh_path(spark, "products")
    )


def append_unpriced(listings: DataFrame, table: str = PRODUCTS, as_of: dt.date | None = None) -> DataFrame:
    """Phase two: widen `table` with the load date and append the unpriced rows.

    Returns the table's rows without a price, which are exactly the appended ones.
    """
    spark = listings.sparkSession
    tables.append(complete_unpriced(listings, as_of or today_utc()), table, evolve=True)
    return spark.table(table).where(F.col("price").isNull())


def two_phase_load(listings: DataFrame, table: str = PRODUCTS, as_of: dt.date | None = None) -> DataFrame:
    """Run the phases `table` still lacks and return the finished table.

    Works from any state a stop can leave: no table; phase one only; widened
    but not appended; appended in part; or complete. Phase two is done if as many
    rows carry a load date as are due; if only some do, they are taken back
    before it runs again.
    """
    spark = listings.sparkSession
    as_of = as_of or today_utc()
    if not tables.table_exists(spark, table):
        create_products(listings, table)
    widened = LOAD_DATE in [c.lower() for c in spark.table(table).columns]
    if not widened:
        tables.add_column(spark, table, LOAD_DATE, "date")
    due = complete_unpriced(listings, as_of)
    dated = spark.table(table).where(F.col(LOAD_DATE).isNotNull()).count()
    if dated != due.count():
        if dated:
            tables.replace_contents(spark, table, spark.table(table).where(F.col(LOAD_DATE).isNull()))
        tables.append(due, table)
    return spark.table(table)


def preview_unpriced(spark: SparkSession, table: str = PRODUCTS, n: int = 5, show: bool = True) -> DataFrame:
    """Up to n products without a price; printed when `show`."""
    rows = spark.table(table).where(F.col("price").isNull()).limit(n)
    if show:
        rows.show(n, truncate=False)
    return rows


def _listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "listings")


def products_complete_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create raw.products from the complete, priced listings."""
    return create_products(_listings(spark, data_dir), tables.free_table_name(spark, PRODUCTS))


def products_unpriced_append(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Create raw.products, then widen it and append the unpriced listings."""
    listings = _listings(spark, data_dir)
    name = tables.free_table_name(spark, PRODUCTS)
    create_products(listings, name)
    return append_unpriced(listings, name, as_of)


def products_two_phase_load(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Both product loads into a new raw.products."""
    return two_phase_load(_listings(spark, data_dir), tables.free_table_name(spark, PRODUCTS), as_of)


def products_unpriced_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both loads, then up to five unpriced products (printed)."""
    name = tables.free_table_name(spark, PRODUCTS)
    two_phase_load(_listings(spark, data_dir), name)
    return preview_unpriced(spark, name)


_COLS = ", ".join(PRODUCT_COLUMNS)
_COMPLETE = "uniq_id IS NOT NULL AND description IS NOT NULL AND number_available_in_stock IS NOT NULL"

PRODUCTS_COMPLETE_TABLE_SQL = f"SELECT {_COLS} FROM listings WHERE {_COMPLETE} AND price IS NOT NULL"

PRODUCTS_UNPRICED_APPEND_SQL = f"""
SELECT {_COLS}, (now() AT TIME ZONE 'UTC')::DATE AS updated_at FROM listings WHERE {_COMPLETE} AND price IS NULL
"""

PRODUCTS_TWO_PHASE_LOAD_SQL = f"""
SELECT {_COLS}, CAST(NULL AS DATE) AS updated_at FROM listings WHERE {_COMPLETE} AND price IS NOT NULL
UNION ALL
SELECT {_COLS}, (now() AT TIME ZONE 'UTC')::DATE AS updated_at FROM listings WHERE {_COMPLETE} AND price IS NULL
"""

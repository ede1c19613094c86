"""Jobs over the product-listing export: parsing, counting, validation, ordering.

All columns arrive as text. Parsers are regular expressions evaluated in the
JVM (see `estuary.functions.listings`); counts are partial aggregates, so the
one brand far more common than the rest is pre-aggregated on every task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estuary.functions.listings import offer_parts, price_bounds, price_parsed, rating, review_count, stock_parts
from estuary.functions.text import brand_key, top_category, trim_ws
from estuary.operators import tables
from estuary.plans.common import load
from estuary.schemas import LISTING_COLUMNS, PRODUCT_REQUIRED
from estuary.session import fresh_path
from estuary.sources.files import QUOTED_TEXT, read_delimited, read_parquet, write_parquet

# Rank error allowed for the approximate price quantiles, as a fraction of n.
QUANTILE_ACCURACY = 10_000  # percentile_approx accuracy: rank error <= n / accuracy


def listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw listing export (all text) stored in `data_dir`."""
    return load(spark, data_dir, "listings")


def read_listing_export(spark: SparkSession, path: str | list[str], *, infer: bool = False) -> DataFrame:
    """Read the headed, quoted CSV export; quoted values may span lines."""
    return read_delimited(spark, path, header=True, infer=infer, **QUOTED_TEXT)


# ---------------------------------------------------------------- parsing


def with_prices(df: DataFrame) -> DataFrame:
    """Adds price_low, price_high and parsed from the price text."""
    low, high = price_bounds("price")
    return df.withColumns({"price_low": low, "price_high": high, "parsed": price_parsed("price")})


def listings_price_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Low and high decimal price of each listing's price text."""
    return with_prices(listings(spark, data_dir)).select("uniq_id", "price", "price_low", "price_high", "parsed")


# DuckDB form of the price grammar, for the queries stating results.
_D_WS = r"[\s\x{00A0}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{85}\x{1C}-\x{1F}]"
_D_AMOUNT = r"(?:[0-9]{1,3}(?:,[0-9]{3})+|[0-9]+)(?:\.[0-9]{1,2})?"
_D_TRIM = f"regexp_replace(price, '^{_D_WS}+|{_D_WS}+$', '', 'g')"
_D_PRICES = f"""
  SELECT *,
    CASE WHEN regexp_full_match(t, '£({_D_AMOUNT})') THEN replace(regexp_extract(t, '£({_D_AMOUNT})', 1), ',', '')::DECIMAL(12,2)
         WHEN regexp_full_match(t, '£({_D_AMOUNT}){_D_WS}*-{_D_WS}*£({_D_AMOUNT})')
           THEN replace(regexp_extract(t, '^£({_D_AMOUNT})', 1), ',', '')::DECIMAL(12,2) END AS price_low,
    CASE WHEN regexp_full_match(t, '£({_D_AMOUNT})') THEN replace(regexp_extract(t, '£({_D_AMOUNT})', 1), ',', '')::DECIMAL(12,2)
         WHEN regexp_full_match(t, '£({_D_AMOUNT}){_D_WS}*-{_D_WS}*£({_D_AMOUNT})')
           THEN replace(regexp_extract(t, '£({_D_AMOUNT})$', 1), ',', '')::DECIMAL(12,2) END AS price_high
  FROM (SELECT *, {_D_TRIM} AS t FROM listings)
"""

LISTINGS_PRICE_PARSE_SQL = f"""
SELECT uniq_id, price, price_low, price_high, price_low IS NOT NULL AS parsed FROM ({_D_PRICES})
"""


def listings_stock_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock text such as '5 new' split into a count and a lower-case condition."""
    count, condition = stock_parts("number_available_in_stock")
    return listings(spark, data_dir).select(
        "uniq_id", "number_available_in_stock", count.alias("stock_count"), condition.alias("stock_condition")
    )


_D_STOCK = f"regexp_replace(number_available_in_stock, '^{_D_WS}+|{_D_WS}+$', '', 'g')"
LISTINGS_STOCK_PARSE_SQL = f"""
SELECT uniq_id, number_available_in_stock,
  CASE WHEN regexp_full_match(s, '[0-9]+{_D_WS}+[[:alpha:]]+') THEN TRY_CAST(regexp_extract(s, '^([0-9]+)', 1) AS INTEGER) END AS stock_count,
  CASE WHEN regexp_full_match(s, '[0-9]+{_D_WS}+[[:alpha:]]+') AND TRY_CAST(regexp_extract(s, '^([0-9]+)', 1) AS INTEGER) IS NOT NULL
       THEN lower(regexp_extract(s, '([[:alpha:]]+)$', 1)) END AS stock_condition
FROM (SELECT *, {_D_STOCK} AS s FROM listings)
"""


def listings_review_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review counts and star ratings as numbers."""
    return listings(spark, data_dir).select(
        "uniq_id", review_count("number_of_reviews").alias("review_count"), rating("average_review_rating").alias("rating")
    )


def _d_trim(c: str) -> str:
    return f"regexp_replace({c}, '^{_D_WS}+|{_D_WS}+$', '', 'g')"


_D_REVIEWS = f"""CASE WHEN regexp_full_match({_d_trim('number_of_reviews')}, '(?:[0-9]{{1,3}}(?:,[0-9]{{3}})+|[0-9]+)')
  THEN TRY_CAST(replace({_d_trim('number_of_reviews')}, ',', '') AS BIGINT) END"""

LISTINGS_REVIEW_PARSE_SQL = f"""
SELECT uniq_id, {_D_REVIEWS} AS review_count,
  CASE WHEN regexp_full_match({_d_trim('average_review_rating')}, '[0-9]+(?:\\.[0-9]+)? out of 5 stars')
        AND TRY_CAST(regexp_extract({_d_trim('average_review_rating')}, '^([0-9.]+)', 1) AS DOUBLE) BETWEEN 0 AND 5
       THEN TRY_CAST(regexp_extract({_d_trim('average_review_rating')}, '^([0-9.]+)', 1) AS DOUBLE) END AS rating
FROM listings
"""


# ---------------------------------------------------------------- counting


def _top_category(df: DataFrame) -> DataFrame:
    return df.withColumn("top_category", top_category("amazon_category_and_sub_category"))


def listings_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct ids and priced rows per top-level category."""
    df = _top_category(listings(spark, data_dir))
    return df.groupBy("top_category").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("uniq_id").alias("distinct_ids"),
        F.count("price").alias("priced_rows"),
    )


_D_TOP = f"regexp_replace(split_part(amazon_category_and_sub_category, '>', 1), '^{_D_WS}+|{_D_WS}+$', '', 'g')"

LISTINGS_CATEGORY_COUNTS_SQL = f"""
SELECT {_D_TOP} AS top_category, count(*) AS rows, count(DISTINCT uniq_id) AS distinct_ids,
       count(price) AS priced_rows
FROM listings GROUP BY 1
"""


def listings_price_stats_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed-price statistics per top-level category."""
    df = with_prices(_top_category(listings(spark, data_dir))).where(F.col("parsed"))
    return df.groupBy("top_category").agg(
        F.count(F.lit(1)).alias("priced_rows"),
        F.min("price_low").alias("min_low"),
        F.max("price_high").alias("max_high"),
        F.avg(F.col("price_low").cast("double")).alias("avg_low"),
    )


LISTINGS_PRICE_STATS_BY_CATEGORY_SQL = f"""
SELECT {_D_TOP} AS top_category, count(*) AS priced_rows, min(price_low) AS min_low,
       max(price_high) AS max_high, avg(price_low::DOUBLE) AS avg_low
FROM ({_D_PRICES}) WHERE price_low IS NOT NULL GROUP BY 1
"""


def listings_price_range_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per top category: how often parsed prices are ranges, and how wide the ranges are."""
    df = with_prices(_top_category(listings(spark, data_dir))).where(F.col("parsed"))
    is_range = trim_ws("price").rlike("-")
    width = F.when(is_range, F.col("price_high") - F.col("price_low"))
    out = df.groupBy("top_category").agg(
        F.count(F.lit(1)).alias("priced_rows"),
        F.count_if(is_range).alias("range_rows"),
        F.avg(width.cast("double")).alias("avg_width"),
        F.max(width).alias("max_width"),
    )
    return out.withColumn("range_share", (F.col("range_rows") / F.col("priced_rows")).cast("double"))


LISTINGS_PRICE_RANGE_WIDTH_SQL = f"""
SELECT {_D_TOP} AS top_category, count(*) AS priced_rows, count(*) FILTER (WHERE t LIKE '%-%') AS range_rows,
       avg(CASE WHEN t LIKE '%-%' THEN (price_high - price_low)::DOUBLE END) AS avg_width,
       max(CASE WHEN t LIKE '%-%' THEN price_high - price_low END) AS max_width,
       (count(*) FILTER (WHERE t LIKE '%-%'))::DOUBLE / count(*) AS range_share
FROM ({_D_PRICES}) WHERE price_low IS NOT NULL GROUP BY 1
"""


def listings_approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of the low price per top category.

    `percentile_approx` keeps a mergeable sketch per group, so the cost does not
    depend on how many prices a category holds; its rank error is at most
    n / QUANTILE_ACCURACY, well inside 1% of n.
    """
    df = with_prices(_top_category(listings(spark, data_dir))).where(F.col("parsed"))
    q = F.percentile_approx(F.col("price_low").cast("double"), [0.5, 0.9], QUANTILE_ACCURACY)
    return (
        df.groupBy("top_category")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("top_category", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )


def listings_category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows at every level of the category path, top category down to leaf."""
    df = listings(spark, data_dir).where(F.col("amazon_category_and_sub_category").isNotNull())
    levels = F.filter(F.transform(F.split("amazon_category_and_sub_category", ">"), lambda x: trim_ws(x)), lambda x: x != "")
    paths = F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(levels), F.lit(0))),
        lambda n: F.struct(n.cast("int").alias("level"), F.array_join(F.slice(levels, 1, n), " > ").alias("category_path")),
    )
    exploded = df.select(F.explode(F.when(F.size(levels) > 0, paths)).alias("p")).select("p.*")
    return exploded.groupBy("level", "category_path").agg(F.count(F.lit(1)).alias("rows"))


LISTINGS_CATEGORY_ROLLUP_SQL = f"""
WITH l AS (
  SELECT list_filter(list_transform(string_split(amazon_category_and_sub_category, '>'),
                                    lambda x: regexp_replace(x, '^{_D_WS}+|{_D_WS}+$', '', 'g')), lambda x: x <> '') AS lv
  FROM listings WHERE amazon_category_and_sub_category IS NOT NULL)
SELECT CAST(n AS INTEGER) AS level, array_to_string(lv[1:n], ' > ') AS category_path, count(*) AS rows
FROM l, range(1, len(lv) + 1) AS r(n)
GROUP BY 1, 2
"""


def listings_manufacturer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, raw spellings and priced rows per normalized brand name."""
    df = listings(spark, data_dir)
    return df.groupBy(brand_key("manufacturer").alias("manufacturer_key")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("manufacturer").alias("spellings"),
        F.count("price").alias("priced_rows"),
    )


LISTINGS_MANUFACTURER_COUNTS_SQL = f"""
SELECT nullif(lower(regexp_replace(regexp_replace(manufacturer, '^{_D_WS}+|{_D_WS}+$', '', 'g'), '{_D_WS}+', ' ', 'g')), '')
         AS manufacturer_key,
       count(*) AS rows, count(DISTINCT manufacturer) AS spellings, count(price) AS priced_rows
FROM listings GROUP BY 1
"""


def seller_offers(df: DataFrame) -> DataFrame:
    """Offers per seller unpacked from each listing's 'name (£price) | ...' text."""
    items = F.transform(F.split("sellers", r"\|"), lambda x: trim_ws(x))

    def offer(item):
        seller, price = offer_parts(item)
        return F.struct(seller.alias("seller"), price.alias("price"))

    offers = df.select("uniq_id", F.explode(F.transform(items, offer)).alias("o")).where(F.col("o.seller").isNotNull())
    return offers.groupBy(F.col("o.seller").alias("seller")).agg(
        F.count(F.lit(1)).alias("offers"),
        F.count_distinct("uniq_id").alias("listings"),
        F.min("o.price").alias("min_price"),
    )


def listings_seller_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offers per seller: count, listings with an offer, lowest price."""
    return seller_offers(listings(spark, data_dir))


LISTINGS_SELLER_OFFERS_SQL = f"""
WITH items AS (
  SELECT uniq_id, regexp_replace(item, '^{_D_WS}+|{_D_WS}+$', '', 'g') AS it
  FROM listings, unnest(string_split(sellers, '|')) AS u(item) WHERE sellers IS NOT NULL),
o AS (
  SELECT uniq_id,
         regexp_replace(regexp_extract(it, '^(.+?){_D_WS}*\\(£({_D_AMOUNT})\\)$', 1), '^{_D_WS}+|{_D_WS}+$', '', 'g') AS seller,
         replace(regexp_extract(it, '^(.+?){_D_WS}*\\(£({_D_AMOUNT})\\)$', 2), ',', '')::DECIMAL(12,2) AS price
  FROM items WHERE regexp_full_match(it, '(.+?){_D_WS}*\\(£({_D_AMOUNT})\\)'))
SELECT seller, count(*) AS offers, count(DISTINCT uniq_id) AS listings, min(price) AS min_price
FROM o GROUP BY seller
"""


def listings_completeness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: how many listings each product load can take, and why others fail."""
    df = listings(spark, data_dir)
    miss = {c: F.col(c).isNull() for c in ["uniq_id", "price", "description", "number_available_in_stock"]}
    required_ok = ~miss["uniq_id"] & ~miss["description"] & ~miss["number_available_in_stock"]
    out = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(miss["uniq_id"]).alias("missing_uniq_id"),
        F.count_if(miss["price"]).alias("missing_price"),
        F.count_if(miss["description"]).alias("missing_description"),
        F.count_if(miss["number_available_in_stock"]).alias("missing_stock"),
        F.count_if(required_ok & ~miss["price"]).alias("complete_priced"),
        F.count_if(required_ok & miss["price"]).alias("complete_unpriced"),
    )
    return out.withColumn("incomplete", F.col("rows") - F.col("complete_priced") - F.col("complete_unpriced"))


LISTINGS_COMPLETENESS_REPORT_SQL = """
SELECT count(*) AS rows, count(*) - count(uniq_id) AS missing_uniq_id, count(*) - count(price) AS missing_price,
       count(*) - count(description) AS missing_description,
       count(*) - count(number_available_in_stock) AS missing_stock,
       count(*) FILTER (WHERE uniq_id IS NOT NULL AND description IS NOT NULL
                          AND number_available_in_stock IS NOT NULL AND price IS NOT NULL) AS complete_priced,
       count(*) FILTER (WHERE uniq_id IS NOT NULL AND description IS NOT NULL
                          AND number_available_in_stock IS NOT NULL AND price IS NULL) AS complete_unpriced,
       count(*) FILTER (WHERE uniq_id IS NULL OR description IS NULL OR number_available_in_stock IS NULL) AS incomplete
FROM listings
"""


# ---------------------------------------------------------------- validation


def incomplete_rows(df: DataFrame) -> DataFrame:
    """Rows neither product load takes, with the names of their missing required columns."""
    missing = F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in PRODUCT_REQUIRED])
    any_missing = F.col(PRODUCT_REQUIRED[0]).isNull()
    for c in PRODUCT_REQUIRED[1:]:
        any_missing = any_missing | F.col(c).isNull()
    return df.where(any_missing).select(*LISTING_COLUMNS, missing.alias("missing_columns"))


def listings_incomplete_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write incomplete listings to a quarantine table and return it."""
    out = incomplete_rows(listings(spark, data_dir))
    name = tables.free_table_name(spark, "quarantine.listings_incomplete")
    return tables.create_table(out, name, location=fresh_path(spark, "quarantine-listings"))


LISTINGS_INCOMPLETE_QUARANTINE_SQL = """
SELECT *, concat_ws(',', CASE WHEN uniq_id IS NULL THEN 'uniq_id' END,
                         CASE WHEN description IS NULL THEN 'description' END,
                         CASE WHEN number_available_in_stock IS NULL THEN 'number_available_in_stock' END) AS missing_columns
FROM listings WHERE uniq_id IS NULL OR description IS NULL OR number_available_in_stock IS NULL
"""


def listings_uniq_id_format_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per id problem: 'missing' (NULL) or 'malformed' (not 32 lower-case hex)."""
    df = listings(spark, data_dir)
    uid = F.col("uniq_id")
    problem = F.when(uid.isNull(), F.lit("missing")).when(~uid.rlike(r"^[0-9a-f]{32}\z"), F.lit("malformed"))
    return df.select(problem.alias("problem")).where(F.col("problem").isNotNull()).groupBy("problem").agg(F.count(F.lit(1)).alias("rows"))


LISTINGS_UNIQ_ID_FORMAT_CHECK_SQL = """
SELECT problem, count(*) AS rows FROM (
  SELECT CASE WHEN uniq_id IS NULL THEN 'missing'
              WHEN NOT regexp_full_match(uniq_id, '[0-9a-f]{32}') THEN 'malformed' END AS problem
  FROM listings) WHERE problem IS NOT NULL GROUP BY problem
"""


def listings_conflicting_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids that occur with differing row contents.

    Rows are first counted per (id, full row), which folds exact repeats
    map-side; the per-id totals then read one row per version.
    """
    df = listings(spark, data_dir).where(F.col("uniq_id").isNotNull())
    versions = df.groupBy(*LISTING_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    per_id = versions.groupBy("uniq_id").agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("versions"), F.count_distinct("price").alias("prices")
    )
    return per_id.where(F.col("versions") >= 2)


LISTINGS_CONFLICTING_IDS_SQL = """
WITH v AS (SELECT *, count(*) AS n FROM listings WHERE uniq_id IS NOT NULL GROUP BY ALL)
SELECT uniq_id, sum(n)::BIGINT AS rows, count(*) AS versions, count(DISTINCT price) AS prices
FROM v GROUP BY uniq_id HAVING count(*) >= 2
"""


# ---------------------------------------------------------------- row selection


def listings_exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct listing row once."""
    return listings(spark, data_dir).select(*LISTING_COLUMNS).distinct()


LISTINGS_EXACT_DEDUP_SQL = "SELECT DISTINCT * FROM listings"


def sort_by_name(df: DataFrame) -> DataFrame:
    """All rows by product name ascending (code-point order), NULLs first.

    A global sort: Spark samples the key to range-partition the rows, so each
    task sorts one slice and the slices come out in order.
    """
    return df.orderBy(F.col("product_name").asc_nulls_first())


def listings_sort_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listing, sorted by product name (code points), NULLs first."""
    return sort_by_name(listings(spark, data_dir).select(*LISTING_COLUMNS))


LISTINGS_SORT_BY_NAME_SQL = "SELECT * FROM listings ORDER BY product_name COLLATE \"C\" NULLS FIRST"


def top_k_by_name(df: DataFrame, n: int = 20) -> DataFrame:
    """The first n rows in product-name order with a full tie-break, ranked.

    `orderBy(...).limit(n)` plans as a bounded top-k per task followed by one
    merge of n rows per task, never a full sort.
    """
    order = [F.col("product_name").asc_nulls_first(), F.col("uniq_id").asc_nulls_first()] + [
        F.col(c).asc_nulls_first() for c in LISTING_COLUMNS if c not in ("product_name", "uniq_id")
    ]
    top = df.select(*LISTING_COLUMNS).orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *LISTING_COLUMNS)


def listings_top_k_by_name(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first n listings in product-name order with a full tie-break, ranked."""
    return top_k_by_name(listings(spark, data_dir), n)


_ORDER_C = ", ".join(
    f'{c} COLLATE "C" NULLS FIRST'
    for c in ["product_name", "uniq_id"] + [c for c in LISTING_COLUMNS if c not in ("product_name", "uniq_id")]
)
LISTINGS_TOP_K_BY_NAME_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY {_ORDER_C}) AS INTEGER) AS rank, *
FROM listings ORDER BY {_ORDER_C} LIMIT 20
"""


def listings_top_reviewed(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most reviewed distinct listings, ties broken by id then name.

    Exact repeats count once, but de-duplicating every full row (descriptions
    run to thousands of words) would shuffle the whole export. The k-th
    distinct row's sort key is at most the k-th smallest distinct key, so the
    job first finds the k smallest distinct (count, id, name) keys from those
    three short columns, then de-duplicates full rows only among rows carrying
    one of them: at most k keys, broadcast.
    """
    df = listings(spark, data_dir).select(*LISTING_COLUMNS)
    counted = df.withColumn("review_count", review_count("number_of_reviews")).where(F.col("review_count").isNotNull())
    order = [F.col("review_count").desc(), F.col("uniq_id").asc_nulls_last(), F.col("product_name").asc()]
    key = ["review_count", "uniq_id", "product_name"]
    top_keys = counted.select(*key).dropDuplicates().orderBy(*order).limit(k)
    candidates = counted.join(F.broadcast(top_keys), [counted[c].eqNullSafe(top_keys[c]) for c in key], "left_semi")
    top = candidates.dropDuplicates(LISTING_COLUMNS).orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "uniq_id", "product_name", "review_count"
    )


LISTINGS_TOP_REVIEWED_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM listings),
r AS (SELECT uniq_id, product_name, {_D_REVIEWS.replace('number_of_reviews', 'd.number_of_reviews')} AS review_count FROM d)
SELECT CAST(row_number() OVER (ORDER BY review_count DESC, uniq_id COLLATE "C" NULLS LAST, product_name COLLATE "C") AS INTEGER) AS rank,
       uniq_id, product_name, review_count
FROM r WHERE review_count IS NOT NULL
ORDER BY review_count DESC, uniq_id COLLATE "C" NULLS LAST, product_name COLLATE "C" LIMIT 10
"""


# ---------------------------------------------------------------- file pipelines


def csv_to_parquet(spark: SparkSession, source: str | list[str], target: str) -> DataFrame:
    """Convert the CSV export to Parquet in `target`, replacing it; count what reads back.

    The job writes with no sort or shuffle; the count is a partial aggregate
    over the written files.
    """
    write_parquet(read_listing_export(spark, source), target)
    return read_parquet(spark, target).agg(F.count(F.lit(1)).alias("row_count"))


def positional_csv_to_parquet(spark: SparkSession, source: str | list[str], target: str) -> DataFrame:
    """Store the CSV export in `target` as it stands, replacing what was there, and read it back.

    No record is taken as a header and no type is inferred: columns are _c0,
    _c1 and so on, all text, and the record that holds the names is a row.
    """
    write_parquet(read_delimited(spark, source, **QUOTED_TEXT), target)
    return read_parquet(spark, target)


def csv_to_raw_table(spark: SparkSession, source: str | list[str], table: str = "raw.listings_raw") -> DataFrame:
    """Load the CSV export (names from the header, inferred types) into a new table.

    Fails, creating nothing, when the table already exists: the check runs
    before the (two-pass) inference read.
    """
    if tables.table_exists(spark, table):
        raise tables.TableExistsError(f"table {table} already exists")
    df = read_listing_export(spark, source, infer=True)
    return tables.create_table(df, table, location=fresh_path(spark, "listings-raw"))

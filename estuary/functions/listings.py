"""Parsers for the free-text fields of the product-listing export."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from estuary.functions.text import WS, trim_ws

# A pound amount: digits, optionally grouped by commas in threes, then
# optionally '.' and one or two decimals.
AMOUNT = r"(?:[0-9]{1,3}(?:,[0-9]{3})+|[0-9]+)(?:\.[0-9]{1,2})?"
SINGLE_PRICE = rf"^£({AMOUNT})\z"
PRICE_RANGE = rf"^£({AMOUNT}){WS}*-{WS}*£({AMOUNT})\z"
PRICE_DECIMAL = "decimal(12,2)"


def _decimal(text: Column) -> Column:
    return F.regexp_replace(text, ",", "").try_cast(PRICE_DECIMAL)


def price_bounds(col: Column | str) -> tuple[Column, Column]:
    """(low, high) decimal prices of a price text, both NULL unless it parses."""
    t = trim_ws(col)
    single = F.regexp_extract(t, SINGLE_PRICE, 1)
    lo = F.regexp_extract(t, PRICE_RANGE, 1)
    hi = F.regexp_extract(t, PRICE_RANGE, 2)
    is_single = t.rlike(SINGLE_PRICE)
    is_range = t.rlike(PRICE_RANGE)
    low = F.when(is_single, _decimal(single)).when(is_range, _decimal(lo))
    high = F.when(is_single, _decimal(single)).when(is_range, _decimal(hi))
    both = low.isNotNull() & high.isNotNull()  # an amount may be too large for the type
    return F.when(both, low), F.when(both, high)


def price_parsed(col: Column | str) -> Column:
    return price_bounds(col)[0].isNotNull()


STOCK = rf"^([0-9]+){WS}+(\p{{L}}+)\z"


def stock_parts(col: Column | str) -> tuple[Column, Column]:
    """(count int, condition lower-case) of stock text such as '5 new'."""
    t = trim_ws(col)
    ok = t.rlike(STOCK)
    count = F.when(ok, F.regexp_extract(t, STOCK, 1).try_cast("int"))
    condition = F.when(ok & count.isNotNull(), F.lower(F.regexp_extract(t, STOCK, 2)))
    return F.when(condition.isNotNull(), count), condition


REVIEW_COUNT = r"^(?:[0-9]{1,3}(?:,[0-9]{3})+|[0-9]+)\z"
RATING = r"^([0-9]+(?:\.[0-9]+)?) out of 5 stars\z"


def review_count(col: Column | str) -> Column:
    t = trim_ws(col)
    return F.when(t.rlike(REVIEW_COUNT), F.regexp_replace(t, ",", "").try_cast("bigint"))


def rating(col: Column | str) -> Column:
    t = trim_ws(col)
    v = F.when(t.rlike(RATING), F.regexp_extract(t, RATING, 1).try_cast("double"))
    return F.when((v >= 0) & (v <= 5), v)


# One seller offer: 'name (£amount)'; a name may hold line breaks.
OFFER = rf"(?s)^(.+?){WS}+\(£({AMOUNT})\)\z"


def offer_parts(item: Column) -> tuple[Column, Column]:
    """(seller, price) of one trimmed offer item; both NULL unless it parses."""
    ok = item.rlike(OFFER)
    seller = F.when(ok, trim_ws(F.regexp_extract(item, OFFER, 1)))
    price = F.when(ok, _decimal(F.regexp_extract(item, OFFER, 2)))
    return seller, price

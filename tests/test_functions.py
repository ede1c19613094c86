"""Column expressions on small hand-made inputs, odd values included."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from estuary.functions.dates import usable_date
from estuary.functions.listings import offer_parts, price_bounds, price_parsed, rating, review_count, stock_parts
from estuary.functions.text import brand_key, fold_text, fold_text_value, squeeze_ws, top_category, trim_ws
from estuary.sources.event_logs import is_json_object


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_usable_date_accepts_only_real_eight_digit_dates(spark):
    values = ["20240229", "0", "00000000", "00000101", "", "20230229", "202406081", "2024061", "20240608 ", "2024-06-08", None, "20240101\n", "２０２４０１０１"]
    got = one_col(spark, values, usable_date)
    assert got[0] == dt.date(2024, 2, 29)
    assert got[1:] == [None] * (len(values) - 1)


def test_usable_date_never_throws_under_ansi(spark):
    spark.conf.set("spark.sql.ansi.enabled", "true")
    assert one_col(spark, ["20231340", "99999999"], usable_date) == [None, None]


@pytest.mark.parametrize(
    "text,low,high",
    [
        ("£1,299.00", "1299.00", "1299.00"),
        ("£3.49 - £6.28", "3.49", "6.28"),
        ("£3.49-£6.28", "3.49", "6.28"),
        ("  £7.53 ", "7.53", "7.53"),
        (" £12 ", "12.00", "12.00"),
        ("£1,29.00", None, None),
        ("£12.345", None, None),
        ("12.00", None, None),
        ("£3 - ", None, None),
        ("", None, None),
        (None, None, None),
    ],
)
def test_price_bounds(spark, text, low, high):
    df = spark.createDataFrame([(text,)], "p string")
    lo, hi = price_bounds("p")
    row = df.select(lo, hi, price_parsed("p")).first()
    assert row[0] == (Decimal(low) if low else None)
    assert row[1] == (Decimal(high) if high else None)
    assert row[2] is (low is not None)


def test_stock_parts(spark):
    df = spark.createDataFrame([("5 new",), (" 12 Used ",), ("new",), ("5",), ("5 new 2",), (None,), ("99999999999 new",)], "s string")
    count, cond = stock_parts("s")
    rows = [tuple(r) for r in df.select(count, cond).collect()]
    assert rows == [(5, "new"), (12, "used"), (None, None), (None, None), (None, None), (None, None), (None, None)]


def test_review_count_and_rating(spark):
    df = spark.createDataFrame(
        [("25,000", "4.5 out of 5 stars"), ("1,00", "5.5 out of 5 stars"), (" 7 ", "3 out of 5 stars"), (None, None), ("12345", "four")],
        "n string, r string",
    )
    rows = [tuple(r) for r in df.select(review_count("n"), rating("r")).collect()]
    assert rows == [(25000, 4.5), (None, None), (7, 3.0), (None, None), (12345, None)]


def test_offer_parts(spark):
    df = spark.createDataFrame([("Toy Barn (£27.37)",), ("Shop (£1,200)",), ("no price",), ("(£3.00)",)], "i string")
    seller, price = offer_parts(F.col("i"))
    rows = [tuple(r) for r in df.select(seller, price).collect()]
    assert rows == [("Toy Barn", Decimal("27.37")), ("Shop", Decimal("1200.00")), (None, None), (None, None)]


def test_text_helpers(spark):
    assert one_col(spark, ["  a  b  ", None], trim_ws) == ["a  b", None]
    assert one_col(spark, ["  a \t b  "], squeeze_ws) == ["a b"]
    assert one_col(spark, [" Toys > Cars", "Toys>Cars", "Plain ", None, "> x"], top_category) == ["Toys", "Toys", "Plain", None, ""]
    assert one_col(spark, ["  Peta  Toys ", "PETA TOYS", "   ", None], brand_key) == ["peta toys", "peta toys", None, None]


def test_fold_text_matches_python(spark):
    # Made-up trade names: composed and decomposed accents, case and spacing.
    names = ["SÃO  BENTINHO", "são bentinho", " Farmácia do São Bentinho ", "STRASSE", "straße", None]
    got = one_col(spark, names, fold_text)
    assert got == [fold_text_value(n) for n in names]
    assert got[0] == got[1] == "sao bentinho"
    assert got[3] == got[4] == "strasse"


def test_is_json_object(spark):
    lines = ['{"a":1}', ' {"a":1} ', '{"a":', '[1,2]', '"s"', "null", '{"a":1} x', '{"a":1}{"b":2}', "", "{}", '{"a":1},{"b":2}']
    assert one_col(spark, lines, is_json_object) == [True, True, False, False, False, False, False, False, False, True, False]


def test_amount_too_large_for_the_price_type_does_not_parse(spark):
    df = spark.createDataFrame([("£99999999999999",), ("£1 - £99999999999999",), ("£2",)], "p string")
    got = [tuple(r) for r in df.select(*price_bounds("p"), price_parsed("p")).collect()]
    assert got[:2] == [(None, None, False)] * 2 and got[2][2]


def test_offer_names_may_hold_line_breaks_and_need_a_blank_before_the_price(spark):
    df = spark.createDataFrame([("Shop\nTwo (£2.00)",), ("Tight(£2.00)",)], "o string")
    assert [r[0] for r in df.select(offer_parts(F.col("o"))[0]).collect()] == ["Shop\nTwo", None]


def test_searchable_folds_like_the_plain_function(spark):
    from estuary.functions.text import fold_text_value, searchable

    names = ["  SAO \t Bento ", "São  BENTO", "Straße", "", None, "a\x1cb"]
    assert one_col(spark, names, searchable) == [fold_text_value(n) for n in names]

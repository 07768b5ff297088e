"""Column functions on hand-made edge cases, including odd values."""

# Every value below is made up for the tests.

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cdclake.functions.scalar import (amount_category, email_domain, is_usd, name_length, null_tokens_to_null,
                                      price_category, text_to_decimal, text_to_int)


def one_column(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_price_bands_are_strict_and_null_is_high(spark):
    df = one_column(spark, [Decimal("-1"), Decimal("9.99"), Decimal("10.00"), Decimal("99.99"),
                            Decimal("100.00"), None], "v decimal(10,2)")
    got = [r[0] for r in df.select(price_category("v")).collect()]
    assert got == ["Low", "Low", "Medium", "Medium", "High", "High"]


def test_amount_bands(spark):
    df = one_column(spark, [Decimal("99.99"), Decimal("100.00"), Decimal("999.99"), Decimal("1000.00"), None],
                    "v decimal(15,2)")
    got = [r[0] for r in df.select(amount_category("v")).collect()]
    assert got == ["Small", "Medium", "Medium", "Large", "Large"]


def test_lenient_decimal_rounds_half_away_and_rejects_bad_text(spark):
    values = ["9.995", "-9.995", "abc", "NaN", "100000000.00", " 12", "0123", "12.0", "1,200.00", "99999999.994",
              "99999999.995", "0.0049999999999999999999999", "+5", "1e5", ".5", "12\n", None]
    got = [r[0] for r in one_column(spark, values).select(text_to_decimal("v")).collect()]
    assert got == [Decimal("10.00"), Decimal("-10.00"), None, None, None, Decimal("12.00"), Decimal("123.00"),
                   Decimal("12.00"), None, Decimal("99999999.99"), None, Decimal("0.00"), Decimal("5.00"),
                   None, None, None, None]


def test_text_to_int_rounds_and_checks_range(spark):
    values = ["2.5", "-2.5", "2147483647", "2147483648", "-2147483648", "007", "x", None]
    got = [r[0] for r in one_column(spark, values).select(text_to_int("v")).collect()]
    assert got == [3, -3, 2147483647, None, -2147483648, 7, None, None]


def test_is_usd_is_case_sensitive(spark):
    got = [r[0] for r in one_column(spark, ["USD", "usd", " USD", None]).select(is_usd("v")).collect()]
    assert got == [True, False, False, None]


def test_email_domain_after_first_at(spark):
    values = ["a@b@c", "abc", "a@", None, "x@Example.COM", "line@one\ntwo"]
    got = [r[0] for r in one_column(spark, values).select(email_domain("v")).collect()]
    assert got == ["b@c", "", "", None, "Example.COM", "one\ntwo"]


def test_name_length_counts_code_points(spark):
    got = [r[0] for r in one_column(spark, ["Żółć ", "😀", "", None]).select(name_length("v")).collect()]
    assert got == [5, 1, 0, None]


@pytest.mark.parametrize("token", ["", "NA", "N/A", "null", "None"])
def test_null_tokens(spark, token):
    df = one_column(spark, [token, f" {token}", token.lower() + "x"])
    got = [r[0] for r in df.select(null_tokens_to_null("v")).collect()]
    assert got[0] is None and got[1] == f" {token}"


def test_functions_work_on_streams(spark, tmp_path):
    path = str(tmp_path / "in")
    one_column(spark, ["USD", "EUR"]).write.parquet(path)
    stream = spark.readStream.schema("v string").parquet(path).select(is_usd("v").alias("u"))
    q = stream.writeStream.format("memory").queryName("usd_flags").trigger(availableNow=True).start()
    q.awaitTermination()
    assert sorted(r.u for r in spark.table("usd_flags").collect()) == [False, True]
    assert F.col("x") is not None

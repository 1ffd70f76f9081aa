import math

from pyspark.sql import functions as F

from tradelens.functions import (
    gl_band, gl_bin, hhi_band, pad_code, parse_decimal, signed_pct_text, trim_ws, usd_text,
    year_from_file_name,
)


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"c {dtype}")
    return [r[0] for r in df.select(expr(F.col("c"))).collect()]


def test_pad_code_pads_short_codes_and_never_cuts(spark):
    assert one_col(spark, ["10121", "010121", "1234567", "7", ""], pad_code) == [
        "010121", "010121", "1234567", "000007", "000000"]


def test_parse_decimal_is_lenient(spark):
    got = one_col(spark, ["1.5", "NA", "", None, "abc", "-2", "3e2", " 4 "], parse_decimal)
    assert got == [1.5, None, None, None, None, -2.0, 300.0, 4.0]


def test_year_from_file_name(spark):
    got = one_col(spark, ["flows_h12_y2019_r2601.csv", "x_y1999.csv", "nothing.csv"], year_from_file_name)
    assert got == [2019, 1999, None]


def test_trim_ws_strips_unicode_space(spark):
    assert one_col(spark, ["  abc \t", "a b"], trim_ws) == ["abc", "a b"]


def test_usd_text_scales_by_absolute_value(spark):
    got = one_col(spark, [1.5e12, -2.5e6, 999.0, None, 1234567.0], usd_text, "double")
    assert got == ["US$ 1,500.0 bi", "US$ -2.5 mi", "US$ 999", None, "US$ 1.2 mi"]


def test_signed_pct_text_rounds_exact_binary_value(spark):
    got = one_col(spark, [12.34, -3.0, 0.25, math.inf, -math.inf, None, 1234.56], signed_pct_text, "double")
    assert got == ["+12.3%", "-3.0%", "+0.2%", "+inf%", "-inf%", None, "+1234.6%"]
    assert got[2] == f"{0.25:+.1f}%"


def test_bins_are_right_closed(spark):
    got = one_col(spark, [0.0, 20.0, 20.0001, 40.0, 60.0, 80.0, 100.0, None], gl_bin, "double")
    assert got == ["0-20", "0-20", "20-40", "20-40", "40-60", "60-80", "80-100", None]


def test_bands(spark):
    assert one_col(spark, [0.1, 0.15, 0.25, None], hhi_band, "double") == ["low", "moderate", "high", None]
    assert one_col(spark, [60.0, 59.9, 30.0, 29.9, None], gl_band, "double") == [
        "high", "moderate", "moderate", "low", None]

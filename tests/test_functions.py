"""Column expressions on hand-built rows."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from gridpanel.functions.dates import fractional_year, month_number, year_bucket
from gridpanel.functions.numeric import (placeholder_number, placeholder_or_decimal, ratio,
                                         relative_error, row_total, truncate_round)
from gridpanel.functions.similarity import row_correlation, with_unit_profile, dot
from gridpanel.functions.text import is_kept_header, normalize_header, request_fields


def one_col(spark, values, schema="v string"):
    return spark.createDataFrame([(v,) for v in values], schema)


def test_placeholder_numbers(spark):
    df = one_col(spark, [".", "12.5", "-3", None, " 8953.626", "1e3", ".5", "5.", "+2E-1"])
    out = df.select(placeholder_or_decimal("v").alias("ok"), placeholder_number("v").alias("x")).collect()
    assert all(r.ok for r in out)
    assert [r.x for r in out] == [0.0, 12.5, -3.0, None, 8953.626, 1000.0, 0.5, 5.0, 0.2]


@pytest.mark.parametrize("bad", ["abc", "", "NaN", "Infinity", "1d", "0x10", "1.2.3", "--5", "1e", "n/a", " .", ". "])
def test_non_numbers_are_rejected(spark, bad):
    assert not one_col(spark, [bad]).select(placeholder_or_decimal("v")).first()[0]


def test_ratio_and_totals(spark):
    df = spark.createDataFrame([(1.0, 0.0, None), (6.0, 3.0, 2.0)], "a double, b double, c double")
    out = df.select(ratio("a", "b").alias("r"), row_total(["a", "b", "c"]).alias("t")).collect()
    assert out[0].r is None and out[1].r == 2.0
    assert [r.t for r in out] == [1.0, 11.0]


def test_truncate_round_half_even(spark):
    df = spark.createDataFrame([(2500.9,), (3500.2,), (-1499.0,), (None,)], "v double")
    assert [r[0] for r in df.select(truncate_round("v", -3)).collect()] == [2000, 4000, -1000, None]


def test_relative_error(spark):
    df = spark.createDataFrame([(10.0, 9.0), (10.0, 10.0), (0.0, 1.0)], "a double, p double")
    rel = [r[0] for r in df.select(relative_error("a", "p")).collect()]
    assert rel[0] == pytest.approx(0.1) and rel[1] == 0.0 and rel[2] is None


def test_month_labels_and_calendar(spark):
    df = one_col(spark, ["jan", "January", "SEPTEMBER", "Sep", "sept", "13"])
    assert [r[0] for r in df.select(month_number("v")).collect()] == [1, 1, 9, 9, None, None]
    d = spark.createDataFrame([(dt.date(2009, 12, 1), 2004)], "d date, y int")
    r = d.select(fractional_year("d").alias("t"), year_bucket("y", 5).alias("p"),
                 year_bucket("y", 10).alias("dec")).first()
    assert r.t == 2010.0 and r.p == 2000 and r.dec == 2000


def test_header_normalization(spark):
    raw = ["Plant\nState", "Netgen\nJanuary", "NETGEN_JAN", "NET GENERATION\n(megawatthours)",
           "AER\nFuel Type Code", "Fuel Use\nJanuary", "  STATE  ", "Netgen  Feb"]
    out = one_col(spark, raw).select(normalize_header("v").alias("n")) \
        .select("n", is_kept_header("n").alias("k")).collect()
    assert [r.n for r in out] == ["state", "netgen_january", "netgen_jan",
                                  "net generation (megawatthours)", "aer fuel type code",
                                  "fuel use january", "state", "netgen_feb"]
    assert [r.k for r in out] == [True, True, True, True, True, False, True, True]


def test_request_fields(spark):
    # Requests typed for the test, in the styles users type them.
    texts = ["1 2 3 4 5 6 7 8 la", "1, 2,3,4,5,6,7,8, la ", "1 2\t3 4 5 6 7 8 ny", "1,2,LA,",
             "  ", None]
    out = [r[0] for r in one_col(spark, texts).select(request_fields("v")).collect()]
    assert out[0][-1] == "LA" and len(out[0]) == 9
    assert out[1] == ["1", "2", "3", "4", "5", "6", "7", "8", "LA"]
    assert out[2][-1] == "NY" and len(out[2]) == 9
    assert out[3] == ["1", "2", "LA", ""]
    assert out[4] == [""]
    assert out[5] is None


def test_row_correlation_and_profiles(spark):
    rows = [(1.0, 2.0, 3.0, 2.0, 4.0, 6.0), (1.0, 2.0, 3.0, 3.0, 2.0, 1.0), (1.0, 2.0, 3.0, 5.0, 5.0, 5.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double, x double, y double, z double")
    corr = [r[0] for r in df.select(row_correlation([F.col("a"), F.col("b"), F.col("c")],
                                                    [F.col("x"), F.col("y"), F.col("z")])).collect()]
    assert corr[0] == pytest.approx(1.0) and corr[1] == pytest.approx(-1.0) and corr[2] is None
    prof = with_unit_profile(with_unit_profile(df, ["a", "b", "c"], "p"), ["x", "y", "z"], "q")
    via_dot = [r[0] for r in prof.select(dot([F.col(f"p{i}") for i in range(3)],
                                             [F.col(f"q{i}") for i in range(3)])).collect()]
    assert via_dot[0] == pytest.approx(1.0) and via_dot[1] == pytest.approx(-1.0) and via_dot[2] is None
    assert not math.isnan(via_dot[0])

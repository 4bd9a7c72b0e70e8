"""DataFrame operators on hand-computed cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gridpanel.operators.aggregate import (abs_correlation_matrix, describe_columns,
                                           shared_histogram, sum_by, typical_values)
from gridpanel.operators.lookups import (deflate, keep_known, recode,
                                         unknown_keys)
from gridpanel.operators.reshape import append_by_name, melt, pivot_unique
from gridpanel.operators.windows import (dense_rank_within, rank_extremes, scale_to_max,
                                         share_of_total, standardize, top_k)
from gridpanel.plans.panels import census_population_at


def test_sum_by_gives_zero_for_all_null_group(spark):
    df = spark.createDataFrame([("a", None), ("a", None), ("b", 2.0), (None, 5.0)], "k string, v double")
    out = {r.k: r.v for r in sum_by(df, ["k"], ["v"]).collect()}
    assert out == {"a": 0.0, "b": 2.0, None: 5.0}


def test_pivot_unique_and_melt_invert(spark):
    long = spark.createDataFrame([("s", "fossil", 1.0), ("s", "geo", 2.0), ("t", "fossil", 3.0)],
                                 "state string, fuel string, v double")
    wide = pivot_unique(long, ["state"], "fuel", "v", ["fossil", "geo", "wind"])
    rows = {r.state: r for r in wide.collect()}
    assert rows["s"].geo == 2.0 and rows["t"].geo is None and rows["s"].wind is None
    back = melt(wide, ["state"], ["fossil", "geo", "wind"], "fuel", "v").filter(F.col("v").isNotNull())
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, long.collect()))


def test_pivot_unique_fails_on_duplicate(spark):
    long = spark.createDataFrame([("s", "fossil", 1.0), ("s", "fossil", 2.0)], "state string, fuel string, v double")
    with pytest.raises(Exception, match="duplicate"):
        pivot_unique(long, ["state"], "fuel", "v", ["fossil"]).collect()


def test_lookups(spark):
    areas = spark.createDataFrame([("Iowa",), ("New England",)], "area string")
    codes = spark.createDataFrame([("Iowa", "IA")], "State string, shorthand string")
    assert [r[0] for r in keep_known(areas, codes, "area", "State").collect()] == ["Iowa"]
    assert [r[0] for r in unknown_keys(areas, "area", codes, "State").collect()] == ["New England"]
    assert sorted(r[0] for r in recode(areas, "area", codes, "State", "shorthand").collect()) == ["IA", "New England"]


def test_deflate_and_missing_year(spark):
    prices = spark.createDataFrame([(2010, 12.0), (2011, 5.0)], "y int, price double")
    factors = spark.createDataFrame([(2010, 1.25)], "year int, adj double")
    ok = deflate(prices.filter("y = 2010"), factors, F.col("y"), "price", "real").first()
    assert ok.real == pytest.approx(9.6)
    with pytest.raises(Exception, match="no inflation factor"):
        deflate(prices, factors, F.col("y"), "price", "real").collect()


def test_interpolation_knots(spark):
    df = spark.createDataFrame([(dt.date(1999, 6, 1),), (dt.date(2005, 6, 1),), (dt.date(2009, 12, 1),),
                                (dt.date(2022, 6, 1),)], "date date")
    census = df.withColumn("pop_2000", F.lit(1200).cast("long")).withColumn("pop_2010", F.lit(2400).cast("long")) \
               .withColumn("pop_2020", F.lit(3000).cast("long"))
    out = [r[0] for r in census.select(census_population_at(F.col("date"))).collect()]
    assert out == [1140, 1860, 2400, 3150]
    trunc = spark.createDataFrame([(dt.date(2000, 9, 1), 1000, 1010, 1020)],
                                  "date date, pop_2000 long, pop_2010 long, pop_2020 long")
    assert trunc.select(census_population_at(F.col("date"))).first()[0] == 1000


def test_describe_quartiles(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "v double")
    r = describe_columns(df, ["v"]).first()
    assert (r["count"], r.q25, r.q50, r.q75, r["min"], r["max"]) == (4, 1.75, 2.5, 3.25, 1.0, 4.0)
    one = describe_columns(spark.createDataFrame([(1.0,)], "v double"), ["v"]).first()
    assert one.std is None


def test_correlation_constant_column_is_null(spark):
    df = spark.createDataFrame([(1.0, 5.0, 2.0), (2.0, 5.0, 4.0), (3.0, 5.0, None)], "a double, c double, b double")
    out = {(r.col_a, r.col_b): r.abs_corr for r in abs_correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert len(out) == 9
    assert out[("a", "c")] is None and out[("c", "c")] is None
    assert out[("a", "b")] == pytest.approx(1.0) and out[("a", "a")] == pytest.approx(1.0)


def test_histogram_edges(spark):
    df = spark.createDataFrame([("t", 0.0), ("t", 5.0), ("t", 10.0)], "target string, x double")
    out = sorted((r.bin, r.lo, r.hi, r.n) for r in shared_histogram(df, "target", "x", 2, ["t", "u"]).collect()
                 if r.target == "t")
    assert out == [(1, 0.0, 5.0, 1), (2, 5.0, 10.0, 2)]
    flat = shared_histogram(spark.createDataFrame([("t", 3.0)], "target string, x double"), "target", "x", 20, ["t"])
    assert [(r.bin, r.lo, r.hi, r.n) for r in flat.collect()] == [(1, 3.0, 3.0, 1)]


def test_windows(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("a", 3.0)], "g string, v double")
    z = sorted(r.v for r in standardize(df, ["g"], ["v"]).collect())
    assert z == pytest.approx([-1.0, 0.0, 1.0])
    s = sorted(r.v for r in scale_to_max(df, ["g"], ["v"]).collect())
    assert s == pytest.approx([1 / 3, 2 / 3, 1.0])
    sh = sorted(r.sh for r in share_of_total(df, ["g"], "v", "sh").collect())
    assert sum(sh) == pytest.approx(1.0)
    ranks = spark.createDataFrame([("p", "x", 5.0), ("p", "y", 5.0), ("p", "z", 7.0), ("p", "w", None)],
                                  "p string, s string, v double")
    got = {r.s: r.r for r in dense_rank_within(ranks, ["p"], "v", "r").collect()}
    assert got == {"x": 1, "y": 1, "z": 2, "w": None}
    ext = rank_extremes(spark.createDataFrame([("a", 1), ("a", 9), ("b", 5)], "e string, r int"), "e", "r", 1, 10)
    assert sorted(r.e for r in ext.collect()) == ["a", "a"]
    best = top_k(df, ["g"], [F.col("v").desc()], 2)
    assert sorted(r.v for r in best.collect()) == [2.0, 3.0]


def test_typical_values_rounding(spark):
    df = spark.createDataFrame([("A", 2000.9), ("A", 3000.9), ("B", 3500.2)], "state string, v double")
    out = {(r.state, r.stat): r.v for r in typical_values(df, "state", ["v"]).collect()}
    assert out[("A", "mean")] == 2000 and out[("B", "mean")] == 4000 and out[("B", "std")] is None
    assert out[("A", "std")] == 1000


def test_append_by_name(spark):
    a = spark.createDataFrame([(1, "x")], "i int, s string")
    b = spark.createDataFrame([(2,)], "i int")
    assert sorted(map(tuple, append_by_name([a, b]).collect())) == [(1, "x"), (2, None)]


def test_swap_axes_sort_and_preview(spark):
    from gridpanel.operators.ordering import preview, sort_rows
    from gridpanel.operators.reshape import swap_axes
    ranks = spark.createDataFrame([("AK", 2000, 1), ("AK", 2010, 3), ("HI", 2000, 51)],
                                  "state string, decade int, rank int")
    wide = {r.state: r for r in swap_axes(ranks, "state", "decade", "rank", [2000, 2010, 2020], "rank_").collect()}
    assert (wide["AK"].rank_2000, wide["AK"].rank_2010, wide["AK"].rank_2020) == (1, 3, None)
    assert wide["HI"].rank_2010 is None
    df = spark.createDataFrame([(1, None), (2, 5.0), (3, 9.0)], "i int, v double")
    assert [r.i for r in sort_rows(df, ["v"], [True]).collect()] == [3, 2, 1]
    assert [r.i for r in sort_rows(df, ["v"]).collect()] == [2, 3, 1]
    assert [r.i for r in preview(df, ["i"], 2).collect()] == [1, 2]

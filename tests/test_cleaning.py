"""Cleaning of generation lines on hand-built and on the odd tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gridpanel.plans import audit, cleaning
from gridpanel.sources.tables import Tables
from tests.lines import line, records


def test_annual_column_and_months_are_kept_apart(spark):
    rows = [line(months=["10"] * 12, annual=125.0), line(row=7, code="WND", months=["."] * 11 + ["5"], annual=None)]
    recs = records(spark, rows)
    annual = cleaning.state_annual(recs).first()
    assert annual.fossil == 125.0 and annual.wind == 0.0 and annual.geo is None
    monthly = cleaning.state_monthly(recs)
    assert monthly.count() == 12
    sums = monthly.agg(F.sum("fossil"), F.sum("wind")).first()
    assert sums[0] == 120.0 and sums[1] == 5.0
    rec = {r.fuel_category: r for r in cleaning.annual_monthly_reconciliation(recs).collect()}
    assert rec["fossil"].difference == 5.0 and rec["wind"].annual_mwh == 0.0


def test_null_state_counts_nationally_only(spark):
    recs = records(spark, [line(state=None), line(row=7)])
    assert cleaning.fuel_monthly(recs).agg(F.sum("units_mwh")).first()[0] == 240.0
    assert cleaning.state_monthly(recs).agg(F.sum("fossil")).first()[0] == 120.0
    assert cleaning.unattributed_generation(recs).agg(F.sum("units_mwh")).first()[0] == 120.0


def test_repeats_storage_years_and_nulls(spark):
    months = ["1", None, " 2", "-3", ".", "0", "1e1", "1", "1", "1", "1", "1"]
    rows = [line(months=months), line(months=months),                   # exact copy
            line(row=8, code="HPS"),                                  # pumped storage
            line(row=9, year=2024, months=["abc"] * 12)]              # out of range
    lines = cleaning.clean_generation_lines(records(spark, rows)).collect()
    assert len(lines) == 1
    got = [lines[0][m] for m in ("netgen_jan", "netgen_feb", "netgen_mar", "netgen_apr", "netgen_may", "netgen_jul")]
    assert got == [1.0, None, 2.0, -3.0, 0.0, 10.0]
    assert lines[0].fuel_category == "fossil"


@pytest.mark.parametrize("bad", [dict(code="XYZ"), dict(code=None), dict(months=["1"] * 11 + ["n/a"])])
def test_invalid_lines_fail(spark, bad):
    recs = records(spark, [line(**bad)])
    with pytest.raises(Exception, match="invalid generation line"):
        cleaning.state_monthly(recs).collect()


def test_odd_tables_fail_on_null_fuel_code(spark, odd):
    with pytest.raises(Exception, match="unknown fuel code NULL"):
        cleaning.state_monthly(Tables(spark, odd).generation_records).collect()


def test_shares_sum_to_one(spark, medium):
    shares = cleaning.state_fuel_share(Tables(spark, medium).generation_records)
    cols = ["fossil", "geo", "hydro", "nuclear", "secondary", "solar", "wind"]
    total = sum(F.coalesce(F.col(c), F.lit(0.0)) for c in cols)
    bad = shares.filter(F.abs(total - 1) > 1e-9).count()
    assert bad == 0


def test_national_law(spark, medium):
    recs = Tables(spark, medium).generation_records
    nat = cleaning.fuel_monthly(recs)
    states = cleaning.state_monthly(recs)
    long = states.unpivot(["state", "date"], ["fossil", "geo", "hydro", "nuclear", "secondary", "solar", "wind"],
                          "fuel_category", "v").groupBy("fuel_category", "date").agg(F.sum("v").alias("s"))
    un = cleaning.unattributed_generation(recs).withColumnRenamed("units_mwh", "u")
    joined = nat.join(long, ["fuel_category", "date"], "left").join(un, ["fuel_category", "date"], "left")
    diff = joined.select(F.abs(F.col("units_mwh") - F.coalesce("s", F.lit(0.0)) - F.coalesce("u", F.lit(0.0)))
                         .alias("d")).agg(F.max("d")).first()[0]
    assert diff < 1e-6


def test_source_audit_hand_case(spark):
    rows = [line(), line(), line(row=7, state=None), line(row=8, code="HPS"),
            line(source="late_supplement.xlsx", year=2003, loaded=dt.datetime(2020, 1, 1))]
    out = {r.source_file: r for r in audit.source_file_audit(records(spark, rows)).collect()}
    main = out["gen_2015_000.xlsx"]
    assert (main.rows, main.distinct_rows, main.repeated_rows, main.null_state_lines, main.storage_lines,
            main.report_years) == (4, 3, 1, 1, 1, 1)


def test_header_collision_fails(spark):
    layouts = spark.createDataFrame([(2015, 6, 1, "Plant State"), (2015, 6, 2, "STATE")],
                                    "report_year int, header_row int, position int, raw_header string")
    with pytest.raises(Exception, match="two kept headers"):
        audit.header_normalization(layouts).collect()


def test_month_labels_mixed_styles_and_unknown(spark):
    layouts = spark.createDataFrame([(2015, 6, 1, "Netgen\nJanuary"), (2015, 6, 2, "NETGEN_FEB"),
                                     (2015, 6, 3, "Net Generation\n(Megawatthours)")],
                                    "report_year int, header_row int, position int, raw_header string")
    got = sorted((r.column_name, r.date) for r in audit.month_labels(layouts).collect())
    assert got == [("netgen_feb", dt.date(2015, 2, 1)), ("netgen_january", dt.date(2015, 1, 1))]
    bad = spark.createDataFrame([(2015, 6, 1, "Netgen_Janvier")],
                                "report_year int, header_row int, position int, raw_header string")
    with pytest.raises(Exception, match="unknown month label"):
        audit.month_labels(bad).collect()


def test_record_quantiles_are_close_to_exact(spark, medium):
    recs = Tables(spark, medium).generation_records
    q = {r.fuel_category: r for r in audit.record_value_quantiles(recs).collect()}
    lines = cleaning.clean_generation_lines(recs)
    values = lines.select("fuel_category", F.explode(F.array(*[f"netgen_{m}" for m in
        ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")])).alias("v")) \
        .filter(F.col("v").isNotNull()).toPandas()
    for cat, grp in values.groupby("fuel_category"):
        vals = sorted(grp.v)
        n = len(vals)
        r = q[cat]
        assert r.n == n and r["min"] == vals[0] and r["max"] == vals[-1]
        for name, p in (("p01", 0.01), ("p25", 0.25), ("p50", 0.5), ("p75", 0.75), ("p99", 0.99)):
            import math
            exact_rank = max(1, math.ceil(p * n))
            lo, hi = max(1, exact_rank - int(0.01 * n) - 1), min(n, exact_rank + int(0.01 * n) + 1)
            assert vals[lo - 1] <= r[name] <= vals[hi - 1]


def test_annual_totals_shuffle_no_month_columns(spark, small):
    """Months are validated where lines are read, and dropped before repeats are removed."""
    plan = cleaning.state_annual(Tables(spark, small).generation_records)._jdf.queryExecution().executedPlan().toString()
    assert "first(net_generation_mwh" in plan and "first(netgen_jan" not in plan
    monthly = cleaning.state_monthly(Tables(spark, small).generation_records)._jdf.queryExecution().executedPlan().toString()
    assert "first(netgen_jan" in monthly and "first(net_generation_mwh" not in monthly

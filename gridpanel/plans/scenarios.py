"""What-if requests: parsing, price predictions and the similar-month search.

A batch of typed requests goes in; per-request tables come out. Parsing and scoring
are column expressions. The search joins each request to its state's history: the
history is one row per state and month, so each request meets a bounded number of
candidate months. They come as one array per state, from which each request keeps only its
best, so that the pairs of requests and months are never sorted or spilled. These joins carry
no hint: adaptive execution measures the history (about a megabyte, whatever the number of
generation lines) and broadcasts it, and splits a hot state's requests where it cannot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridpanel.constants import FUELS, NUMERIC_FEATURES, SECTORS
from gridpanel.functions.numeric import DECIMAL_PATTERN
from gridpanel.functions.similarity import dot, with_unit_profile
from gridpanel.functions.text import request_fields
from gridpanel.operators.aggregate import typical_values
from gridpanel.operators.guards import first_message
from gridpanel.operators.windows import top_k
from gridpanel.plans.model import PriceModel, score_scenarios
from gridpanel.plans.panels import PRICE_PANEL_COLUMNS, zero_filled

PARSED_COLUMNS = ("request_id", "valid", *NUMERIC_FEATURES, "state", "error")
REPORT_COLUMNS = ("request_id", "valid", "error", "state", *SECTORS)

# Digits kept when ranking correlation scores, so that candidates whose scores agree
# up to floating-point noise are ordered by date.
SCORE_DIGITS = 12


def parse_scenarios(requests: DataFrame, codes: DataFrame) -> DataFrame:
    """Seven generation values, population and state of each typed request.

    Malformed requests are flagged (valid = false, parsed columns NULL, a message in
    `error`) instead of failing the job. Identical texts are parsed independently.
    """
    fields = request_fields(F.col("query"))
    lookup = codes.select(F.col("shorthand").alias("__code")).distinct()
    split = requests.select("request_id", "query", fields.alias("__f"))
    state_field = F.try_element_at(F.col("__f"), F.lit(9))
    joined = split.join(lookup, state_field == F.col("__code"), "left")
    n = F.size(F.col("__f"))
    number_checks = []
    for i, name in enumerate(NUMERIC_FEATURES, start=1):
        v = F.try_element_at(F.col("__f"), F.lit(i))
        number_checks.append((~v.rlike(f"^{DECIMAL_PATTERN}$"),
                              F.concat(F.lit(f"{name} is not a number: '"), v, F.lit("'"))))
    error = first_message(
        (F.col("query").isNull() | (F.regexp_replace(F.col("query"), r"(?U)\s", "") == ""),
         F.lit("empty request")),
        (n != 9, F.concat(F.lit("expected 9 fields (7 generation values, population, state), got "),
                          n.cast("string"))),
        *number_checks,
        (F.col("__code").isNull(), F.concat(F.lit("unknown state '"), state_field, F.lit("'"))))
    valid = error.isNull()
    values = [F.when(valid, F.try_element_at(F.col("__f"), F.lit(i)).cast("double")).alias(name)
              for i, name in enumerate(NUMERIC_FEATURES, start=1)]
    return joined.select("request_id", valid.alias("valid"), *values,
                         F.when(valid, state_field).alias("state"), error.alias("error"))


def scenario_answer_errors(requests: DataFrame, codes: DataFrame) -> DataFrame:
    """Requests that cannot be answered, counted by error_kind (no_text, field_count, number
    or state, the first that applies) and state_typed, the last field of the text."""
    fields = requests.select("request_id", F.element_at(request_fields(F.col("query")), -1).alias("state_typed"))
    error = F.col("error")
    kind = (F.when(error == "empty request", "no_text").when(error.startswith("expected "), "field_count")
            .when(error.startswith("unknown state "), "state").otherwise("number"))
    invalid = parse_scenarios(requests, codes).filter(~F.col("valid")).select("request_id", kind.alias("error_kind"))
    typed = F.when(F.col("error_kind") != "no_text", F.col("state_typed")).alias("state_typed")
    return (invalid.join(fields, "request_id").select("error_kind", typed)
            .groupBy("error_kind", "state_typed").agg(F.count("*").alias("requests")))


def scenario_predictions(parsed: DataFrame, model: PriceModel) -> DataFrame:
    """Predicted real price per sector of every valid request, rounded to cents/100."""
    valid = parsed.filter(F.col("valid"))
    return score_scenarios(valid, model).select("request_id", "state", *model.targets)


def search_history(panel: DataFrame) -> DataFrame:
    """The zero-filled generation history that the similar-month search reads."""
    return zero_filled(panel, FUELS).select("state", "date", *NUMERIC_FEATURES)


def _z(value: Column, mean: Column, std: Column) -> Column:
    """z-score, 0 where the std is 0 or undefined."""
    return F.when(std > 0, (value - mean) / std).otherwise(F.lit(0.0))


def _ranked(pairs: DataFrame, k: int) -> DataFrame:
    """Top k candidates per request by score, ties to the earlier date.

    Undefined (NULL) scores sort last and are removed after ranking: a filter placed
    above the window cannot be pushed down into the staged profile projections, where
    inlining it would multiply the expression size.
    """
    order = [F.bround(F.col("score"), SCORE_DIGITS).desc_nulls_last(), F.col("date").asc()]
    best = top_k(pairs, ["request_id"], order, k).filter(F.col("score").isNotNull())
    return best.select("request_id", F.col("rank").cast("int").alias("rank"), "date", "score",
                       "state")


def _with_z(df: DataFrame, value_prefix: str, out_prefix: str) -> DataFrame:
    """Add `out_prefix<feature>` z-scores from `mean_<f>`/`std_<f>` columns."""
    return df.withColumns({
        f"{out_prefix}{f}": _z(F.col(f"{value_prefix}{f}").cast("double"), F.col(f"mean_{f}"),
                               F.col(f"std_{f}"))
        for f in NUMERIC_FEATURES})


def search_profiles(panel: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(statistics per state, unit profile per state and month) of the history searched in."""
    history = search_history(panel)
    stats = history.groupBy("state").agg(
        *[F.avg(f).alias(f"mean_{f}") for f in NUMERIC_FEATURES],
        *[F.stddev_samp(f).alias(f"std_{f}") for f in NUMERIC_FEATURES])
    profiles = with_unit_profile(_with_z(history.join(stats, "state"), "", "z_"),
                                 [f"z_{f}" for f in NUMERIC_FEATURES], "c")
    return stats, profiles.select("state", "date", *[f"c{i}" for i in range(len(NUMERIC_FEATURES))])


def similar_periods(parsed: DataFrame, panel: DataFrame, k: int = 5,
                    with_state: bool = False,
                    profiles: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """The k months of each valid request's state whose z-scored profile of the eight
    features correlates best with the request's; ties go to the earlier month.

    Means and sample stds come from all the state's months; a feature with std 0 or
    undefined has z = 0 on both sides; months whose correlation is undefined are left
    out. `profiles` are those of `search_profiles(panel)`, for callers that search often.
    """
    n = len(NUMERIC_FEATURES)
    stats, candidates = profiles or search_profiles(panel)
    requests = parsed.filter(F.col("valid")).select("request_id", "state", *NUMERIC_FEATURES)
    req = _with_z(requests.join(stats, "state"), "", "z_")
    req = with_unit_profile(req, [f"z_{f}" for f in NUMERIC_FEATURES], "r")
    req = req.select("request_id", "state", *[f"r{i}" for i in range(n)]).repartition("request_id")
    months = candidates.groupBy("state").agg(
        F.collect_list(F.struct("date", *[f"c{i}" for i in range(n)])).alias("months"))

    def by_score(month: Column) -> Column:
        score = dot([F.col(f"r{i}") for i in range(n)], [month[f"c{i}"] for i in range(n)])
        return F.struct(F.bround(score, SCORE_DIGITS).alias("__rounded"), (-F.unix_date(month["date"])).alias("__before"),
                        month["date"].alias("date"), score.alias("score"))

    best = F.slice(F.sort_array(F.transform("months", by_score), asc=False), 1, k)
    scored = req.join(months, "state").select("request_id", "state", F.inline(best)).select(
        "request_id", "state", "date", "score")
    out = _ranked(scored, k)
    return out if with_state else out.drop("state")


def similar_periods_by_population(parsed: DataFrame, panel: DataFrame, k: int = 5,
                                  pool: int = 10, with_state: bool = False) -> DataFrame:
    """As `similar_periods`, but candidates and their statistics are only the `pool`
    months of the state nearest the request's population (ties to the earlier month).
    """
    n = len(NUMERIC_FEATURES)
    history = search_history(panel).groupBy("state").agg(
        F.collect_list(F.struct("date", *NUMERIC_FEATURES)).alias("months"))
    requests = parsed.filter(F.col("valid")).select(
        "request_id", "state", *[F.col(f).alias(f"q_{f}") for f in NUMERIC_FEATURES]) \
        .repartition("request_id")

    def by_gap(month: Column) -> Column:
        gap = F.abs(month["population"].cast("double") - F.col("q_population"))
        return F.struct(gap.alias("__gap"), month["date"].alias("date"), month.alias("month"))

    nearest = F.slice(F.array_sort(F.transform("months", by_gap)), 1, pool)
    pairs = requests.join(history, "state").select(*requests.columns, F.inline(nearest)).select(
        *requests.columns, "__gap", "date", *[F.col(f"month.{f}").alias(f) for f in NUMERIC_FEATURES])
    near = top_k(pairs, ["request_id"], [F.col("__gap").asc(), F.col("date").asc()], pool, "__near")
    w = Window.partitionBy("request_id")
    with_stats = near.withColumns({
        **{f"mean_{f}": F.avg(F.col(f).cast("double")).over(w) for f in NUMERIC_FEATURES},
        **{f"std_{f}": F.stddev_samp(F.col(f).cast("double")).over(w) for f in NUMERIC_FEATURES}})
    with_stats = _with_z(_with_z(with_stats, "", "zc_"), "q_", "zr_")
    with_stats = with_unit_profile(with_stats, [f"zc_{f}" for f in NUMERIC_FEATURES], "c")
    with_stats = with_unit_profile(with_stats, [f"zr_{f}" for f in NUMERIC_FEATURES], "r")
    scored = with_stats.select(
        "request_id", "state", "date",
        dot([F.col(f"r{i}") for i in range(n)], [F.col(f"c{i}") for i in range(n)]).alias("score"))
    out = _ranked(scored, k)
    return out if with_state else out.drop("state")


def scenario_matched_prices(matches: DataFrame, price_panel: DataFrame) -> DataFrame:
    """Observed panel values of each request's matched months that have a price row.

    `matches` must carry the request's state (similar_periods(..., with_state=True)).
    """
    values = price_panel.select(*PRICE_PANEL_COLUMNS)
    joined = matches.join(values, ["state", "date"], "inner")
    return joined.select("request_id", "rank", "date", *PRICE_PANEL_COLUMNS[2:])


def scenario_typical_values(parsed: DataFrame, panel: DataFrame) -> DataFrame:
    """The 'mean' and 'std' typical values of each valid request's state."""
    typical = typical_values(zero_filled(panel, FUELS), "state", NUMERIC_FEATURES)
    requests = parsed.filter(F.col("valid")).select("request_id", "state")
    joined = requests.join(typical, "state")
    return joined.select("request_id", "stat", *NUMERIC_FEATURES)


def scenario_answers(parsed: DataFrame, model: PriceModel) -> DataFrame:
    """One row per request: validity, error, state and predicted prices (NULL when
    invalid)."""
    scored = score_scenarios(parsed, model)
    return scored.select("request_id", "valid", "error", "state",
                         *[F.when(F.col("valid"), F.col(t)).alias(t) for t in model.targets])


def side_tables(parsed: DataFrame, matches: DataFrame, panel: DataFrame,
                price_panel: DataFrame) -> dict[str, DataFrame]:
    """The tables delivered beside the answers, from the requests' similar months
    (similar_periods(..., with_state=True))."""
    return {
        "similar_periods": matches.drop("state"),
        "matched_prices": scenario_matched_prices(matches, price_panel),
        "typical_values": scenario_typical_values(parsed, panel),
    }


def scenario_report(parsed: DataFrame, panel: DataFrame, price_panel: DataFrame,
                    model: PriceModel, k: int = 5) -> dict[str, DataFrame]:
    """All answers to a batch of requests: the per-request answer and its side tables."""
    matches = similar_periods(parsed, panel, k, with_state=True)
    return {"answers": scenario_answers(parsed, model), **side_tables(parsed, matches, panel, price_panel)}


def what_if_from_history(price_panel: DataFrame, model: PriceModel, month, factor: float,
                         digits: int = 2) -> DataFrame:
    """Each state's month scored as is and with its seven fuels scaled by `factor`.

    Both stand-in requests are scored like typed ones (rounded half to even); one row
    per state and target with base, scaled and change = scaled - base.
    """
    rows = price_panel.filter(F.col("date") == F.lit(month))
    scaled_values = {f: F.col(f) * F.lit(float(factor)) for f in FUELS}
    entries = []
    for t in model.targets:
        base = F.bround(model.prediction(t), digits)
        scaled = F.bround(model.prediction(t, values=scaled_values), digits)
        entries.append(F.struct(F.lit(t).alias("target"), base.alias("base"),
                                scaled.alias("scaled")))
    long = rows.select("state", F.inline(F.array(*entries)))
    return long.select("state", "target", "base", "scaled",
                       (F.col("scaled") - F.col("base")).alias("change"))

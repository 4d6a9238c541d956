"""Jobs that watch the deployed models: risk of stored targets, calibration by risk group, and
drift of the values that requests send."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.operators import labels, requests, scoring
from cohortspark.operators.ordered import running_totals
from cohortspark.plans import etl
from cohortspark.plans import requests as request_jobs
from cohortspark.plans import scoring as curve_jobs
from cohortspark.presets import HORIZON_MONTHS
from cohortspark.session import materialize
from cohortspark.sources.tables import read_model_terms


def plan_rn_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Radionecrosis risk within 180 days of every stored target, beside the patient's outcome.

    A missing measurement takes the model's fill; the risk is null if the model has none.
    """
    model = scoring.load_model(read_model_terms(spark, folder), "rn_180d")
    plans = etl.wide_plan_rows(spark, folder)
    measured = {"largest_target_volume_cc": "target_volume_largest"}
    total = F.lit(model.intercept)
    for t in model.features:
        name = measured.get(t.name, t.name)
        value = F.col(name).cast("double") if name in plans.columns else F.lit(None).cast("double")
        center, scale, fill = (F.lit(x).cast("double") for x in (t.center, t.scale, t.fill))
        total = total + F.lit(t.weight) * F.try_divide(F.coalesce(value, fill) - center, scale)
    scored = plans.select("patient_identifier", "gk_id", "target_working_label", scoring.sigmoid(total).alias("prob_rn_180d"))
    outcome = etl.rn_patient_labels(spark, folder).select("patient_identifier", "label_rn_180d")
    return scored.join(outcome, "patient_identifier", "left")


def risk_group_survival(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted against observed mortality by month, for ten groups of predicted 12-month risk.

    Observed mortality allows for censoring: it multiplies the shares of patients at risk who
    survive each interval, and is null from the first interval without anyone at risk.
    """
    risk = 1 - F.col("survival")[HORIZON_MONTHS.index(12)]
    group = F.when(~F.isnan(risk), F.least(F.floor(risk * 10), F.lit(9))).cast("int")
    curves = curve_jobs.curves_wide(spark, folder).withColumn("risk_group", group)
    curves = scoring.explode_curves(curves, ["patient_identifier", "risk_group"])
    seen = labels.person_period(etl.wide_patient_rows(spark, folder), "at_risk")
    seen = seen.select("patient_identifier", F.col("horizon_m").alias("months"), "y")
    # each patient has up to eight rows here, but few columns; a broadcast would unpack them all in the driver
    counts = (
        curves.join(seen.hint("merge"), ["patient_identifier", "months"], "left")
        .groupBy("risk_group", "months")
        .agg(
            F.count("*").alias("n_patients"),
            F.avg("cum_mortality").alias("predicted_mortality"),
            F.count("y").alias("n_at_risk"),
            F.count_if(F.col("y") == 1).alias("n_events"),
        )
    )
    # at most eleven groups of eight months
    months = F.array_sort(F.collect_list(F.struct("months", "n_patients", "predicted_mortality", "n_at_risk", "n_events")))
    groups = counts.groupBy("risk_group").agg(months.alias("m")).select("risk_group", "m", F.posexplode("m").alias("at", "now"))
    alive = F.aggregate(
        F.slice("m", F.lit(1), F.col("at") + 1),
        F.lit(1.0),
        lambda kept, x: kept * (1 - F.try_divide(x["n_events"], x["n_at_risk"])),
    )
    return groups.select("risk_group", "now.*", (1 - alive).alias("observed_mortality"))


def value_counts(rows: DataFrame, terms: list[str], keys: list[str]) -> DataFrame:
    """``term, value, n``: how often each value stands in each column, to six decimals."""
    have = [t for t in terms if t in curve_jobs.numeric_columns(rows)]
    if not have:
        return rows.select(*keys, F.lit("").alias("term"), F.lit(0.0).alias("value"), F.lit(0).cast("long").alias("n")).where("false")
    pairs = F.array(*[F.struct(F.lit(t).alias("term"), (F.round(F.col(t).cast("double"), 6) + 0.0).alias("value")) for t in have])
    values = rows.select(*keys, F.explode(pairs).alias("p")).select(*keys, "p.*").where("value is not null and not isnan(value)")
    return values.groupBy(*keys, "term", "value").agg(F.count("*").alias("n"))


def distribution_distance(sample: DataFrame, base: DataFrame, keys: list[str]) -> DataFrame:
    """Largest distance between the cumulative shares of ``sample`` (``keys, term, value, n``) and
    ``base`` (``term, value, n``), as ``drift`` for each of ``keys`` and term that both have.

    The distance peaks at a value of the sample or just before one, so only those are compared.
    Values are summed in ranges between quantiles of the base, not a column at a time.
    """
    cuts = base.groupBy("term").agg(F.percentile_approx("value", [i / 64 for i in range(1, 64)], 10_000).alias("cuts"))
    in_range = F.size(F.filter("cuts", lambda c: c < F.col("value")))
    both = base.withColumn("base_n", F.col("n")).unionByName(sample.select("term", "value", F.lit(0).alias("n"), F.lit(0).alias("base_n")))
    both = both.groupBy("term", "value").agg(F.sum("base_n").alias("base_n")).join(F.broadcast(cuts), "term")
    order = [F.col("value")]
    both = running_totals(both, order, in_range, {"base_upto": F.col("base_n")}, ["term"]).drop("cuts")
    sample = running_totals(sample.join(F.broadcast(cuts), "term"), order, in_range, {"upto": F.col("n")}, [*keys, "term"]).drop("cuts")
    totals = sample.groupBy(*keys, "term").agg(F.sum("n").alias("all_n"))
    base_totals = base.groupBy("term").agg(F.sum("n").alias("base_all"))
    met = sample.join(both, ["term", "value"]).join(totals, [*keys, "term"]).join(F.broadcast(base_totals), "term")
    at = F.abs(F.col("upto") / F.col("all_n") - F.col("base_upto") / F.col("base_all"))
    before = F.abs((F.col("upto") - F.col("n")) / F.col("all_n") - (F.col("base_upto") - F.col("base_n")) / F.col("base_all"))
    return met.groupBy(*keys, "term").agg(F.max(F.greatest(at, before)).alias("drift"))


def request_feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far the values of curve requests have moved from the stored cohort's, by month and model term."""
    model = scoring.load_model(read_model_terms(spark, folder), curve_jobs.CURVE_MODEL)
    terms = curve_jobs.model_feature_terms(model)
    first = requests.first_valid_per_request(request_jobs.parsed_requests(spark, folder), [requests.CURVE_ROUTE])
    month = F.to_date(F.trunc(F.to_utc_timestamp("received_at", F.current_timezone()), "month"))
    sent = request_jobs.payload_features(first, month.alias("month"))
    sent = materialize(sent.select("month", *[t for t in terms if t in curve_jobs.numeric_columns(sent)]))
    cohort = materialize(value_counts(curve_jobs.model_rows(curve_jobs.scoring_feature_rows(spark, folder), model), terms, []))
    values = materialize(value_counts(sent, terms, ["month"]))
    months = sent.groupBy("month").agg(F.count("*").alias("n_requests"))
    rows = months.withColumn("term", F.explode(F.array(*[F.lit(t) for t in terms])))
    known = values.groupBy("month", "term").agg(F.sum("n").alias("known"))
    found = rows.join(known, ["month", "term"], "left").join(distribution_distance(values, cohort, ["month"]), ["month", "term"], "left")
    return found.select("month", "term", "n_requests", (F.col("n_requests") - F.coalesce("known", F.lit(0))).alias("n_missing"), "drift")

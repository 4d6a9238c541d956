"""Cohort-building operators: tidy visits, patients with outcome labels, treatment plans
enriched with their session's visit measurements, and per-patient label tables.

Everything is keyed by patient or session. Per-patient choices (baseline score,
nearest visit, first row) are aggregates with map-side combine (``max_by``/``min``
over a struct key), never windows, so a patient holding a large share of all rows
is pre-aggregated inside each task instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortspark import presets
from cohortspark.functions.names import col_of, first_of_each_name, normalize_headers, present, resolve_targets
from cohortspark.functions.numbers import lenient_field


def left_join_nonnull_key(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left join on ``key`` where null keys never match.

    Rows with a null key skip the join (their right columns are null) instead of all
    hashing to one shuffle partition, so a table with many missing keys stays balanced.
    """
    matched = left.where(F.col(key).isNotNull()).join(right, key, "left")
    extra = [f for f in right.schema.fields if f.name != key]
    unmatched = left.where(F.col(key).isNull()).select(
        *left.columns, *[F.lit(None).cast(f.dataType).alias(f.name) for f in extra]
    )
    return matched.unionByName(unmatched)


def resolve_and_select(
    df: DataFrame, aliases: dict[str, Sequence[str]], numeric: Sequence[str]
) -> tuple[DataFrame, dict[str, str | None]]:
    """Select the canonical columns whose aliases match, renamed; numeric ones read leniently.

    Unmatched targets are left out. Returns the frame and the target -> source mapping.
    """
    mapping = resolve_targets(df.columns, aliases)
    cols: list[Column] = []
    for target, source in mapping.items():
        if source is None:
            continue
        cols.append((lenient_field(df, source) if target in numeric else col_of(source)).alias(target))
    return df.select(cols), mapping


# ---------------------------------------------------------------- events and patients
def build_events(timeseries: DataFrame) -> DataFrame:
    """Five canonical visit columns; day offset, necrosis grade and score as numbers."""
    out, _ = resolve_and_select(timeseries, presets.EVENT_ALIASES, presets.EVENT_NUMERIC)
    return out


def with_horizon_labels(df: DataFrame, death: str = "days_to_death_from_gk", fu: str = "total_fu_time") -> DataFrame:
    """Censoring-aware survival labels.

    ``label_os_Hd`` is 1 if ``0 <= d <= H``, else 0 if ``fu >= H``, else null (H = 180, 365);
    ``label_os_any`` is 1 if ``d`` is known, else 0 if ``fu`` is known, else null.
    """
    d, f = F.col(death), F.col(fu)
    labels = {
        f"label_os_{h}d": F.when(d.between(0, h), 1).when(f >= h, 0).cast("int") for h in (180, 365)
    }
    labels["label_os_any"] = F.when(d.isNotNull(), 1).when(f.isNotNull(), 0).cast("int")
    return df.withColumns(labels)


def baseline_score(
    events: DataFrame,
    value: str = "kps",
    key: str = "patient_identifier",
    day: str = "time_from_gk_days",
    tie: str = "visit_id",
    out: str = "kps_pre_gk",
) -> DataFrame:
    """As-of baseline per patient over visits with a known day.

    If some visit has day <= 0, the value of the latest of them (equal days: larger tie);
    otherwise that of the earliest visit (equal days: smaller tie). A null value on the
    chosen visit stays null.
    """
    d, t = F.col(day), F.col(tie)
    pre = d <= 0
    order = F.struct(
        pre.alias("pre"),
        F.when(pre, d).otherwise(-d).alias("d"),
        F.when(pre, t).otherwise(-t).alias("t"),
    )
    return (
        events.where(d.isNotNull())
        .groupBy(key)
        .agg(F.max_by(F.col(value), order).alias(out))
    )


def build_patients(individual: DataFrame, timeseries: DataFrame) -> DataFrame:
    """Patient covariates, censoring-aware labels and the pre-treatment performance score.

    One row per patient-sheet row; repeated patients are not merged.
    """
    base, _ = resolve_and_select(individual, presets.PATIENT_ALIASES, presets.PATIENT_NUMERIC)
    for c in presets.PATIENT_ALIASES:
        if c not in base.columns:
            base = base.withColumn(c, F.lit(None).cast("double" if c in presets.PATIENT_NUMERIC else "string"))
    base = with_horizon_labels(base)
    visits = visit_events_with_tie(timeseries)
    kps = baseline_score(visits)
    return base.join(kps, "patient_identifier", "left").select(
        *presets.PATIENT_ALIASES.keys(), *presets.OS_LABELS, "kps_pre_gk"
    )


def visit_events_with_tie(timeseries: DataFrame) -> DataFrame:
    """Canonical visit columns plus the sheet's ``visit_id`` (null if absent) as tie-break."""
    ev, _ = resolve_and_select(
        timeseries, {**presets.EVENT_ALIASES, "visit_id": ["visit_id"]}, presets.EVENT_NUMERIC
    )
    if "visit_id" not in ev.columns:
        ev = ev.withColumn("visit_id", F.lit(None).cast("bigint"))
    return ev


def rn_patient_labels(events: DataFrame, has_days: bool) -> DataFrame:
    """Radionecrosis labels per patient: grade >= 2 within 180 days, 365 days, or ever.

    ``has_days`` says whether any visit in the whole table has a day; without one,
    the timed labels fall back to the ever label.
    """
    g, t = F.col("ctcae_cns_necrosis"), F.col("time_from_gk_days")
    # unknown patients stand for no one and get no label
    hit = F.when(F.col("patient_identifier").isNotNull(), (g >= 2).cast("int"))
    aggs = [F.max(hit).alias("label_rn_any")]
    for h in (180, 365):
        aggs.append(F.max(F.when(t.between(0, h), hit)).alias(f"label_rn_{h}d"))
    per = events.groupBy("patient_identifier").agg(*aggs)
    if not has_days:
        per = per.withColumns({f"label_rn_{h}d": F.col("label_rn_any") for h in (180, 365)})
    return per.select("patient_identifier", *presets.RN_LABELS)


def any_known_day(events: DataFrame) -> bool:
    """Whether any visit has a usable day (stops at the first one found)."""
    return len(events.where(F.col("time_from_gk_days").isNotNull()).select("time_from_gk_days").take(1)) > 0


def nearest_visit(timeseries: DataFrame, key: str = "patient_identifier") -> DataFrame:
    """The visit closest to day 0 per patient: smallest |day|, then smaller day, then smaller visit_id."""
    rows = timeseries.select(
        key,
        "visit_id",
        F.col("gk_id") if "gk_id" in timeseries.columns else F.lit(None).cast("long").alias("gk_id"),
        lenient_field(timeseries, "time_from_gk_days").alias("time_from_gk_days"),
        (lenient_field(timeseries, "kps") if "kps" in timeseries.columns else F.lit(None).cast("double")).alias("kps"),
    ).where(F.col("time_from_gk_days").isNotNull())
    order = F.struct(F.abs("time_from_gk_days"), F.col("time_from_gk_days"), F.col("visit_id"))
    picked = rows.groupBy(key).agg(
        F.min_by(F.struct("visit_id", "gk_id", "time_from_gk_days", "kps"), order).alias("v")
    )
    return picked.select(key, "v.visit_id", "v.gk_id", "v.time_from_gk_days", "v.kps")


def first_row_per_key(df: DataFrame, key: str = "patient_identifier") -> DataFrame:
    """One row per key: the row that sorts first by its columns left to right (nulls first).

    ``min`` over a struct of all columns compares field by field, so the kept values all
    come from one input row, and identical repeats collapse.
    """
    others = [c for c in df.columns if c != key]
    if not others:
        return df.select(key).distinct()
    packed = df.groupBy(key).agg(F.min(F.struct(*[col_of(c) for c in others])).alias("_row"))
    return packed.select(key, *[F.col(f"_row.{c}").alias(c) for c in others])


# ---------------------------------------------------------------- plans
def standard_plans(gkdetails: DataFrame, timeseries: DataFrame) -> tuple[DataFrame, dict[str, str | None]]:
    """Plan rows with aliased plan columns and the session's visit plan measurements.

    The join key is chosen from both schemas: the session id when both sheets carry it
    (left join on equal non-null ids; repeated visit rows of a session fan out); else
    patient and session number when both carry ``gk_count``; else each patient's visit
    nearest to day 0; else no visit columns are brought over.
    """
    plans, mapping = resolve_and_select(
        gkdetails, {**presets.PLAN_ALIASES, "gk_count": ["gk_count"]}, presets.PLAN_NUMERIC
    )
    timeseries = normalize_headers(timeseries, "snake_collapsed")
    has_count = "gk_count" in plans.columns
    vis_cols = [(raw, dst) for raw, dst in presets.VISIT_PLAN_COLUMNS.items() if raw in timeseries.columns]
    measures = [lenient_field(timeseries, raw).alias(dst) for raw, dst in vis_cols]
    clash = {dst: f"{dst}_ts" for _, dst in vis_cols if dst in plans.columns}
    if vis_cols and "gk_id" in plans.columns and "gk_id" in timeseries.columns:
        visits = timeseries.where(F.col("gk_id").isNotNull()).select(F.col("gk_id"), *measures)
        keys = ["gk_id"]
    elif vis_cols and "patient_identifier" in plans.columns and "patient_identifier" in timeseries.columns:
        if has_count and "gk_count" in timeseries.columns:
            visits = timeseries.select("patient_identifier", lenient_field(timeseries, "gk_count").alias("gk_count"), *measures)
            keys = ["patient_identifier", "gk_count"]
        elif "time_from_gk_days" in timeseries.columns and "visit_id" in timeseries.columns:
            near = nearest_visit(timeseries).select("patient_identifier", "visit_id")
            visits = timeseries.join(near, ["patient_identifier", "visit_id"], "left_semi").select(
                "patient_identifier", *measures
            ).dropDuplicates(["patient_identifier"])
            keys = ["patient_identifier"]
        else:
            keys = []
    else:
        keys = []
    if keys == ["gk_id"]:
        plans = left_join_nonnull_key(plans, visits.withColumnsRenamed(clash), "gk_id")
    elif keys:
        plans = plans.join(visits.withColumnsRenamed(clash), keys, "left")
    lead = [c for c in ("patient_identifier", "gk_id") if c in plans.columns]
    rest = [c for c in plans.columns if c not in lead and c != "gk_count"]
    return plans.select(*lead, *rest), {k: v for k, v in mapping.items() if k != "gk_count"}


def plans_with_nearest_visit(gkdetails: DataFrame, timeseries: DataFrame) -> tuple[DataFrame, dict]:
    """Plan rows with the measurements of the patient's visit nearest to treatment, for visit
    sheets without session ids.

    Headers of the visit sheet match after trimming, in any case, with spaces for underscores. All
    values come from one visit, nulls included; measurements that the sheet lacks are null. Also
    returns a report of the join key and the measurements found.
    """
    visits = normalize_headers(timeseries, "snake")
    day = lenient_field(visits, "time_from_gk_days")
    found = {raw: dst for raw, dst in presets.VISIT_PLAN_COLUMNS.items() if raw in visits.columns}
    values = [
        (lenient_field(visits, raw) if raw in found else F.lit(None).cast("double")).alias(dst)
        for raw, dst in presets.VISIT_PLAN_COLUMNS.items()
    ]
    nearest = (
        visits.select("patient_identifier", F.struct(F.abs(day), day, F.col("visit_id")).alias("near"), day.alias("day"), F.struct(*values).alias("v"))
        .where("day is not null")
        .groupBy("patient_identifier")
        .agg(F.min_by("v", "near").alias("v"))
    )
    plans = gkdetails.select(
        "patient_identifier",
        "gk_id",
        lenient_field(gkdetails, "margin_dose").alias("margin_dose"),
        lenient_field(gkdetails, "beam_on_time").alias("beam_on_time_min"),
    )
    joined = plans.join(nearest, "patient_identifier", "left").select(*plans.columns, "v.*")
    return joined, {"join_key": "patient_identifier", "measurements": list(found.values())}


def attach_patient_labels(plans: DataFrame, rn_labels: DataFrame, patients: DataFrame) -> DataFrame:
    """Copy the patient's RN labels, OS labels and baseline score onto each plan row.

    The two small tables are joined first, so that plans take part in one join only, in which Spark
    can split a patient with very many rows.
    """
    os_part = patients.select("patient_identifier", *presets.OS_LABELS, "kps_pre_gk")
    of_patient = rn_labels.join(os_part, "patient_identifier", "full")
    return plans.join(of_patient, "patient_identifier", "left")


def wide_plans(gkdetails: DataFrame, timeseries: DataFrame) -> DataFrame:
    """Wide plan table: every plan-sheet row with its session's visit measurements.

    Plan side keeps the listed columns (first of duplicate renames wins), visit side the
    listed plan columns; all but ids and the site label read leniently. The visit copy of
    ``total_vol_all_targets`` becomes ``total_vol_all_targets_ts``.
    """
    keep = present(gkdetails, presets.WIDE_PLAN_KEEP)
    plan = gkdetails.select(
        [
            (col_of(c) if c in presets.WIDE_PLAN_TEXT else lenient_field(gkdetails, c)).alias(
                presets.WIDE_PLAN_RENAME.get(c, c)
            )
            for c in keep
        ]
    )
    plan = first_of_each_name(plan)
    vkeep = present(timeseries, presets.WIDE_VISIT_KEEP)
    if "gk_id" not in timeseries.columns or "gk_id" not in plan.columns:
        return plan
    vis = timeseries.where(F.col("gk_id").isNotNull()).select(
        F.col("gk_id"), *[lenient_field(timeseries, c).alias(presets.WIDE_VISIT_RENAME.get(c, c)) for c in vkeep]
    )
    vis = first_of_each_name(vis)
    clash = [c for c in vis.columns if c != "gk_id" and c in plan.columns]
    vis = vis.withColumnsRenamed({c: f"{c}_ts" for c in clash})
    joined = left_join_nonnull_key(plan, vis, "gk_id")
    order = [c for c in plan.columns] + [c for c in vis.columns if c != "gk_id"]
    return joined.select(*order)


def wide_patients(individual: DataFrame) -> DataFrame:
    """One row per patient, uncensored labels, numeric covariates (histology kept as text).

    The kept row is the one that sorts first by its columns as read. Labels: 1 if the
    death day ``d`` is known and ``d <= H``, else 0; ``any`` is ``d > 0``. Never null.
    """
    keep = present(individual, presets.WIDE_PATIENT_KEEP)
    first = first_row_per_key(individual)
    text = {"patient_identifier", "primary_cancer"}
    out = first.select(
        [
            (col_of(c) if c in text else lenient_field(first, c)).alias(presets.WIDE_PATIENT_RENAME.get(c, c))
            for c in keep
        ]
    )
    if "days_to_death_from_gk" in out.columns:
        d = F.col("days_to_death_from_gk")
        out = out.withColumns(
            {
                "label_os_180d": F.coalesce((d <= 180).cast("int"), F.lit(0)),
                "label_os_365d": F.coalesce((d <= 365).cast("int"), F.lit(0)),
                "label_os_any": F.coalesce((d > 0).cast("int"), F.lit(0)),
            }
        )
    return out

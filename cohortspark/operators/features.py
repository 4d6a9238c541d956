"""Feature operators: per-patient plan roll-ups, column profiles, hygiene pruning,
feature typing and leak filters.

Roll-ups are one ``groupBy`` with map-side combine. Profiles compute every column's
counts in a single aggregate; distinct counts use one ``count_distinct`` per column in
that same pass.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortspark import presets
from cohortspark.functions.names import col_of


def _agg_columns(present: Sequence[str], sum_cols: set[str]) -> list:
    aggs = []
    for c in present:
        x = col_of(c).cast("double")
        if c in sum_cols:
            aggs.append(F.coalesce(F.sum(x), F.lit(0.0)).alias(f"{c}_sum"))
        else:
            aggs.append(F.avg(x).alias(f"{c}_mean"))
        aggs.append(F.max(x).alias(f"{c}_max"))
    return aggs


def rollup_listed(
    plans: DataFrame,
    sum_cols: Sequence[str] = presets.ROLLUP_SUM,
    mean_cols: Sequence[str] = presets.ROLLUP_MEAN,
    key: str = "patient_identifier",
) -> DataFrame:
    """Per patient: listed burden columns get ``_sum`` (0 when all null) and ``_max``; listed
    dose and geometry columns get ``_mean`` and ``_max``. Absent columns give nothing."""
    have = set(plans.columns)
    ordered = [c for c in sum_cols if c in have] + [c for c in mean_cols if c in have]
    rows = plans.where(F.col(key).isNotNull())
    if not ordered:
        return rows.select(key).distinct()
    return rows.groupBy(key).agg(*_agg_columns(ordered, set(sum_cols)))


def sums_by_name(name: str) -> bool:
    """Name rule for summed roll-ups: starts with ``num_`` or ``total_``, or ends with ``_count``."""
    low = name.lower()
    return low.startswith("num_") or low.startswith("total_") or low.endswith("_count")


def sums_by_part_of_name(name: str) -> bool:
    """Wider name rule: ``num_``, ``total_`` or ``count`` anywhere in the name."""
    return any(part in name.lower() for part in ("num_", "total_", "count"))


def rollup_by_name(
    plans: DataFrame,
    key: str = "patient_identifier",
    skip: Sequence[str] = ("patient_identifier", "gk_id"),
    is_sum: Callable[[str], bool] = sums_by_name,
) -> DataFrame:
    """Roll up every numeric plan column, choosing sum or mean by a rule for its name."""
    numeric = [
        f.name
        for f in plans.schema.fields
        if isinstance(f.dataType, T.NumericType) and f.name not in skip and f.name != key
    ]
    sums = {c for c in numeric if is_sum(c)}
    rows = plans.where(F.col(key).isNotNull())
    if not numeric:
        return rows.select(key).distinct()
    return rows.groupBy(key).agg(*_agg_columns(numeric, sums))


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: row count, non-null count and fraction, distinct non-null values, constancy.

    Rows are unpivoted to ``(column, value)`` pairs and counted per pair, with map-side combine;
    everything else follows from those counts. Numbers are compared by value, text exactly as stored.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    pairs = []
    for c in df.columns:
        is_float = isinstance(types[c], (T.DoubleType, T.FloatType))
        pairs.append(
            F.struct(
                F.lit(c).alias("column_name"),
                (col_of(c).cast("double") if is_float else F.lit(None).cast("double")).alias("d"),
                (F.lit(None).cast("string") if is_float else col_of(c).cast("string")).alias("s"),
            )
        )
    values = df.select(F.inline(F.array(*pairs))).groupBy("column_name", "d", "s").agg(F.count(F.lit(1)).alias("n"))
    known = F.col("d").isNotNull() | F.col("s").isNotNull()
    found = values.groupBy("column_name").agg(
        F.sum("n").alias("n_rows"), F.sum(F.when(known, F.col("n")).otherwise(0)).alias("n_non_null"), F.count_if(known).alias("n_distinct")
    )
    names = df.sparkSession.createDataFrame([(c,) for c in df.columns], "column_name string")
    return names.join(found, "column_name", "left").na.fill(0).select(
        "column_name",
        "n_rows",
        "n_non_null",
        F.when(F.col("n_rows") > 0, F.col("n_non_null") / F.col("n_rows")).alias("non_null_frac"),
        "n_distinct",
        (F.col("n_distinct") == 1).alias("is_constant"),
    )


def column_fill(df: DataFrame) -> DataFrame:
    """Per column: row count, non-null count and constancy, by one aggregate without a shuffle of values."""
    found = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.count(F.lit(1)).alias("n_rows"),
            F.count(col_of(c)).alias("n_non_null"),
            F.coalesce(F.min(col_of(c)) == F.max(col_of(c)), F.lit(False)).alias("is_constant"),
        )
        for c in df.columns
    ]
    return df.agg(F.array(*found).alias("found")).select(F.inline("found"))


def prune_reasons(profile: DataFrame, types: dict[str, str], rule: str, min_nonnull_frac: float = 0.05) -> DataFrame:
    """First hygiene reason per column under ``rule`` (``dts`` or ``extended``); kept columns
    give no row. ``types`` maps column name to its Spark simple type name."""
    nn, constant = F.col("n_non_null"), F.col("is_constant")
    is_double = F.col("column_name").isin([c for c, t in types.items() if t == "double"])
    if rule == "dts":
        reason = (
            F.when(nn == 0, "all_missing")
            .when(nn < F.lit(min_nonnull_frac) * F.col("n_rows"), "high_missing")
            .when(is_double & constant, "low_variance_num")
        )
    elif rule == "extended":
        reason = (
            F.when(nn == 0, "all_missing")
            .when((F.col("n_rows") - nn) >= F.lit(0.995) * F.col("n_rows"), "high_missing")
            .when(constant, "low_variance_num")
        )
    elif rule == "all_missing":
        reason = F.when(nn == 0, "all_missing")
    else:
        raise ValueError(f"unknown prune rule {rule!r}")
    return profile.select(F.lit(rule).alias("rule"), "column_name", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def dropped_columns(df: DataFrame, rule: str, candidates: Sequence[str] | None = None, min_nonnull_frac: float = 0.05) -> dict[str, str]:
    """Columns ``rule`` drops from ``df`` (column -> reason), measured on all its rows."""
    cols = list(candidates) if candidates is not None else df.columns
    if not cols:
        return {}
    prof = column_fill(df.select([col_of(c) for c in cols]))
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    return {r["column_name"]: r["reason"] for r in prune_reasons(prof, types, rule, min_nonnull_frac).collect()}


def feature_kinds(df: DataFrame, columns: Sequence[str], max_categories: int = presets.MAX_CATEGORIES) -> dict[str, str]:
    """``numeric`` for numeric types; other columns ``categorical`` with at most
    ``max_categories`` distinct non-null values, else ``unused``. One aggregate pass."""
    kinds: dict[str, str] = {}
    text: list[str] = []
    types = {f.name: f.dataType for f in df.schema.fields}
    for c in columns:
        if isinstance(types[c], T.NumericType):
            kinds[c] = "numeric"
        else:
            text.append(c)
    if text:
        row = df.agg(*[F.count_distinct(col_of(c)).alias(f"d{i}") for i, c in enumerate(text)]).first()
        for i, c in enumerate(text):
            kinds[c] = "categorical" if row[f"d{i}"] <= max_categories else "unused"
    return {c: kinds[c] for c in columns}


def is_leaky(name: str, preset: str) -> bool:
    """Whether the leak filter ``preset`` removes ``name`` (exact names, then substrings)."""
    exact, subs = presets.LEAK_PRESETS[preset]
    low = name.lower()
    return low in {e.lower() for e in exact} or any(s in low for s in subs)


def leak_report(spark: SparkSession, candidates: Sequence[str], preset_names: Sequence[str] | None = None) -> DataFrame:
    """One row per preset and candidate column that its leak filter removes."""
    names = list(preset_names or presets.LEAK_PRESETS)
    rows = [(p, c) for p in names for c in candidates if is_leaky(c, p)]
    return spark.createDataFrame(rows, "preset string, column_name string")

"""Outcome labels on the monthly horizon grid and person-period expansion.

The grid is months 3, 6, ..., 24 at 30.4375 days a month. Expansion to one row per
horizon is an ``explode`` of a literal array inside the same stage: no shuffle, no
stacked copies of the input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortspark.functions.numbers import months_to_days
from cohortspark.presets import HORIZON_MONTHS


def dead_by(d: Column, fu: Column, months: int | Column) -> Column:
    """1 if dead by the horizon (``d <= t``, no lower bound); 0 if followed to ``t``; else null."""
    t = months_to_days(months) if isinstance(months, int) else months * F.lit(30.4375)
    return F.when(d.isNotNull() & (d <= t), 1).when(fu.isNotNull() & (fu >= t), 0).cast("int")


def interval_labels(
    patients: DataFrame,
    months: Sequence[int] = HORIZON_MONTHS,
    key: str = "patient_identifier",
    death: str = "days_to_death_from_gk",
    fu: str = "total_fu_time",
) -> DataFrame:
    """``y_<m>m`` dead-by-month labels for every patient row."""
    d, f = F.col(death), F.col(fu)
    return patients.select(key, *[dead_by(d, f, m).alias(f"y_{m}m") for m in months])


def person_period(
    patients: DataFrame,
    mode: str = "cumulative",
    months: Sequence[int] = HORIZON_MONTHS,
    keep: Sequence[str] = ("patient_identifier",),
    death: str = "days_to_death_from_gk",
    fu: str = "total_fu_time",
) -> DataFrame:
    """One row per input row and horizon with ``horizon_m``, ``interval_months`` and label ``y``.

    ``cumulative`` keeps every horizon (the dead stay with y = 1); ``at_risk`` keeps a
    patient only up to and including the first horizon reaching the death day.
    """
    if mode not in ("cumulative", "at_risk"):
        raise ValueError(f"unknown person-period mode {mode!r}")
    d, f = F.col(death), F.col(fu)
    prev = [None, *months[:-1]]
    grid = F.array(
        *[F.struct(F.lit(int(m)).alias("m"), F.lit(p).cast("int").alias("prev")) for m, p in zip(months, prev)]
    )
    out = patients.select(*keep, death, fu, F.explode(grid).alias("_h"))
    m = F.col("_h.m")
    if mode == "at_risk":
        # drop horizons after the interval in which the death falls
        dead_before = d.isNotNull() & (d <= F.col("_h.prev") * F.lit(30.4375))
        out = out.where(~F.coalesce(dead_before, F.lit(False)))
    return out.select(
        *keep,
        m.cast("int").alias("horizon_m"),
        m.cast("double").alias("interval_months"),
        dead_by(d, f, m).alias("y"),
    )


def horizon_status_counts(patients: DataFrame, months: Sequence[int] = HORIZON_MONTHS) -> DataFrame:
    """Known / dead / censored-or-unknown patient counts at each horizon."""
    pp = person_period(patients, "cumulative", months)
    return (
        pp.groupBy("horizon_m")
        .agg(
            F.count(F.col("y")).alias("n_known"),
            F.count_if(F.col("y") == 1).alias("n_dead"),
            F.count_if(F.col("y").isNull()).alias("n_censored_or_unknown"),
        )
        .select("horizon_m", "n_known", "n_dead", "n_censored_or_unknown")
    )


def histology_group(c: str = "primary_histology") -> Column:
    """Histology text trimmed and lower-cased (null stays null) for grouping."""
    return F.lower(F.trim(F.col(c).cast("string")))

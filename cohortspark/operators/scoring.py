"""Scoring with deployed logistic models stored as coefficient tables.

A model is a small table of terms (``(intercept)``, numeric features with centre, scale and
fill, and ``column=value`` indicators). Its terms are model state, so they are collected
once and compiled into one column expression: scoring is a projection,
with no join or shuffle. Survival curves evaluate the monthly hazard model for all
horizons in an array, accumulate survival with array functions, and explode at the end.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortspark.presets import HORIZON_MONTHS

INTERCEPT = "(intercept)"
INTERVAL_TERM = "interval_months"


@dataclass(frozen=True)
class Term:
    name: str
    center: float | None
    scale: float | None
    fill: float | None
    weight: float

    @property
    def indicator(self) -> tuple[str, str] | None:
        if "=" in self.name:
            col, val = self.name.split("=", 1)
            return col, val
        return None


@dataclass(frozen=True)
class LinearModel:
    name: str
    terms: tuple[Term, ...]

    @property
    def intercept(self) -> float:
        return sum(t.weight for t in self.terms if t.name == INTERCEPT)

    @property
    def features(self) -> list[Term]:
        return [t for t in self.terms if t.name != INTERCEPT]


def load_model(model_terms: DataFrame, model_name: str) -> LinearModel:
    """Collect one model's terms (repeated identical rows collapse)."""
    rows = (
        model_terms.where(F.col("model_name") == model_name)
        .select("term", "center", "scale", "fill", "weight")
        .distinct()
        .collect()
    )
    terms = tuple(sorted((Term(r["term"], r["center"], r["scale"], r["fill"], r["weight"]) for r in rows), key=lambda t: t.name))
    return LinearModel(model_name, terms)


def standardized(x: Column, term: Term) -> Column:
    center = F.lit(term.center if term.center is not None else 0.0)
    scale = F.lit(term.scale if term.scale not in (None, 0.0) else 1.0)
    return (x - center) / scale


def linear_part(model: LinearModel, value_of: Callable[[Term], Column], skip: Sequence[str] = ()) -> Column:
    """``intercept + sum(weight * z)`` over the model's terms except ``skip``."""
    total: Column = F.lit(model.intercept)
    for t in model.features:
        if t.name in skip:
            continue
        total = total + F.lit(t.weight) * standardized(value_of(t), t)
    return total


def sigmoid(x: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-x))


def filled_value(x: Column, median: float | None, fill: float | None) -> Column:
    """Null -> cohort median -> term fill; then an infinite value becomes 0."""
    v = F.coalesce(x.cast("double"), F.lit(median).cast("double"), F.lit(fill).cast("double"))
    return F.when(F.abs(v) == F.lit(float("inf")), F.lit(0.0)).otherwise(v)


def curve_arrays(
    features: DataFrame,
    model: LinearModel,
    medians: dict[str, float | None],
    months: Sequence[int] = HORIZON_MONTHS,
    overrides: dict[str, Column] | None = None,
) -> DataFrame:
    """Add ``hazard`` and ``survival`` arrays (one entry per month) to each feature row.

    A term reads the same-named numeric column (null if absent or not numeric), then
    median and fill apply.
    ``interval_months`` takes the month. ``survival`` is the running product of
    ``1 - hazard``.
    """
    have = {f.name for f in features.schema.fields if isinstance(f.dataType, T.NumericType)}
    overrides = overrides or {}

    def value_of(t: Term) -> Column:
        if t.name in overrides:
            raw = overrides[t.name]
        elif t.name in have:
            raw = F.col(t.name)
        else:
            raw = F.lit(None).cast("double")
        return filled_value(raw, medians.get(t.name), t.fill)

    static = linear_part(model, value_of, skip=[INTERVAL_TERM])
    interval = [t for t in model.features if t.name == INTERVAL_TERM]
    grid = F.array(*[F.lit(float(m)) for m in months])
    with_static = features.withColumn("_lin", static)

    def hazard_at(m: Column) -> Column:
        x = F.col("_lin")
        for t in interval:
            x = x + F.lit(t.weight) * standardized(m, t)
        return sigmoid(x)

    out = with_static.withColumn("hazard", F.transform(grid, hazard_at))
    out = out.withColumn(
        "survival",
        F.transform(
            "hazard",
            lambda _h, i: F.aggregate(F.slice("hazard", 1, i + 1), F.lit(1.0), lambda acc, h: acc * (F.lit(1.0) - h)),
        ),
    )
    return out.drop("_lin")


def explode_curves(curves: DataFrame, keys: Sequence[str], months: Sequence[int] = HORIZON_MONTHS) -> DataFrame:
    """One row per entity and month with hazard, survival and cumulative mortality."""
    grid = F.array(*[F.lit(int(m)) for m in months])
    zipped = F.arrays_zip(grid.alias("months"), F.col("hazard").alias("hazard"), F.col("survival").alias("survival"))
    return curves.select(*keys, F.explode(zipped).alias("c")).select(
        *keys,
        F.col("c.months").cast("int").alias("months"),
        F.col("c.hazard").alias("hazard"),
        F.col("c.survival").alias("survival"),
        (F.lit(1.0) - F.col("c.survival")).alias("cum_mortality"),
    )


def probability(model: LinearModel, value_of: Callable[[Term], Column]) -> Column:
    """Logistic probability of a fixed-horizon model."""
    return sigmoid(linear_part(model, value_of))

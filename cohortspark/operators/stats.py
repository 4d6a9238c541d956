"""Column statistics the imputer, scaler and scorers learn: exact and approximate
medians, modes, means and population standard deviations.

Exact medians scale without holding a column in one task: an approximate quantile
sketch brackets the middle ranks, then only the distinct values inside the bracket are
counted. The bracket holds about ``6 n / accuracy`` ranks per group.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.functions.names import col_of
from cohortspark.session import materialize

SKETCH_ACCURACY = 100_000
# Groups whose brackets are sent to every task.
FEW_GROUPS = 10_000


def to_long(df: DataFrame, columns: Sequence[str], group_by: Sequence[str] = (), value_type: str = "double") -> DataFrame:
    """Unpivot ``columns`` to ``(group..., column_name, v)`` rows with non-null ``v``."""
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), col_of(c).cast(value_type).alias("v")) for c in columns]
    )
    out = df.select(*group_by, F.explode(pairs).alias("_kv")).select(*group_by, "_kv.column_name", "_kv.v")
    keep = F.col("v").isNotNull()
    if value_type == "double":
        keep = keep & ~F.isnan("v")
    return out.where(keep)


def join_groups(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on equal keys, where null equals null; the keys of ``left`` are kept."""
    other = right.withColumnsRenamed({k: f"_{k}" for k in keys})
    same = reduce(and_, [left[k].eqNullSafe(other[f"_{k}"]) for k in keys])
    return left.join(other, same, how).drop(*[f"_{k}" for k in keys])


def exact_medians(
    df: DataFrame,
    columns: Sequence[str],
    group_by: Sequence[str] = (),
    accuracy: int = SKETCH_ACCURACY,
    moments: bool = False,
) -> DataFrame:
    """Median of each column per group: the middle value, or the mean of the two middle
    values for an even count; groups without a value are absent.

    Returns ``(group..., column_name, n, median)``, plus ``mean`` and ``var_pop`` of the
    non-null values when ``moments`` (computed in the same pass as the sketch). All columns
    are aggregated side by side in two passes, and only counts are shuffled.
    """
    names = [f"_v{i}" for i in range(len(columns))]
    number = [col_of(c).cast("double") for c in columns]
    wide = df.select(*group_by, *[F.when(~F.isnan(x), x).alias(name) for x, name in zip(number, names)])
    margin = 3.0 / accuracy
    shares = F.array(F.lit(max(0.0, 0.5 - margin)), F.lit(min(1.0, 0.5 + margin)))
    extra = (lambda v: [F.avg(v).alias("mean"), F.var_pop(v).alias("var_pop")]) if moments else (lambda v: [])
    sketch = [F.struct(F.count(v).alias("n"), F.percentile_approx(v, shares, accuracy).alias("ends"), *extra(v)).alias(f"{v}_about") for v in names]
    about = wide.groupBy(*group_by).agg(*sketch)
    if group_by:
        about = materialize(about)
        few = about.limit(FEW_GROUPS + 1).count() <= FEW_GROUPS
        wide = join_groups(wide, F.broadcast(about) if few else about, group_by)
        of = {v: F.col(f"{v}_about") for v in names}
    else:
        known = about.first()
        kind = {f.name: f.dataType for f in about.schema.fields}
        constant = lambda row: F.struct(*[F.lit(x).alias(name) for name, x in row.asDict().items()])
        of = {v: constant(known[f"{v}_about"]).cast(kind[f"{v}_about"]) for v in names}
    # values moved to the ends of the bracket keep the middle ranks, and leave few distinct values to count
    inside = {v: F.when(F.col(v).isNotNull(), F.least(F.greatest(F.col(v), of[v]["ends"][0]), of[v]["ends"][1])) for v in names}
    found = [F.struct(F.lit(c).alias("column_name"), F.first(of[v]).alias("about"), F.median(inside[v]).alias("median")) for c, v in zip(columns, names)]
    rows = wide.groupBy(*group_by).agg(F.array(*found).alias("found")).select(*group_by, F.inline("found"))
    carried = [F.col(f"about.{c}").alias(c) for c in (["mean", "var_pop"] if moments else [])]
    return rows.where("about.n > 0").select(*group_by, "column_name", F.col("about.n").alias("n"), "median", *carried)


def fill_median_and_scale(df: DataFrame, columns: Sequence[str]) -> dict[str, dict]:
    """Per column: exact median of non-null values, and the mean and population std of the
    column after filling nulls with that median (a zero std gives scale 1). Columns without
    values get median None, mean 0 and scale 1. One sketch pass plus one ranking pass.
    """
    n_rows = df.count()
    found = {r["column_name"]: r for r in exact_medians(df, columns, moments=True).collect()}
    out = {}
    for c in columns:
        r = found.get(c)
        if r is None or not n_rows:
            out[c] = {"median": None, "mean": 0.0, "scale": 1.0}
            continue
        mean, std = combine_fill_moments(n_rows, r["n"], r["mean"], r["var_pop"] or 0.0, r["median"])
        out[c] = {"median": r["median"], "mean": mean, "scale": std if std > 0 else 1.0}
    return out


def approx_medians(df: DataFrame, columns: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """Approximate median of each column (rank error at most ``n / accuracy``)."""
    long = to_long(df, columns)
    return long.groupBy("column_name").agg(F.percentile_approx("v", 0.5, accuracy).alias("median"))


def median_map(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Exact medians collected as a column -> value dict (one number per column)."""
    rows = exact_medians(df, columns).select("column_name", "median").collect()
    found = {r["column_name"]: r["median"] for r in rows}
    return {c: found.get(c) for c in columns}


def modes(df: DataFrame, columns: Sequence[str], group_by: Sequence[str] = ()) -> DataFrame:
    """Most frequent non-null value per text column and group (ties: smallest by code point).

    Returns ``(group..., column_name, fill_value, n_rows)``; a column without values is absent.
    """
    long = to_long(df, columns, group_by, value_type="string")
    counts = long.groupBy(*group_by, "column_name", "v").agg(F.count(F.lit(1)).alias("n_rows"))
    best = counts.groupBy(*group_by, "column_name").agg(
        F.min_by(F.struct("v", "n_rows"), F.struct(-F.col("n_rows"), F.col("v"))).alias("b")
    )
    return best.select(*group_by, "column_name", F.col("b.v").alias("fill_value"), F.col("b.n_rows").alias("n_rows"))


def combine_fill_moments(n_rows: int, k: int, m1: float, v1: float, fill: float) -> tuple[float, float]:
    """Mean and population std of a column whose ``k`` known values have mean ``m1`` and
    population variance ``v1`` and whose other ``n_rows - k`` values are set to ``fill``."""
    mean = (k * m1 + (n_rows - k) * fill) / n_rows
    var = (k * (v1 + (m1 - mean) ** 2) + (n_rows - k) * (fill - mean) ** 2) / n_rows
    return mean, (var ** 0.5 if var > 0 else 0.0)


def mean_and_scale(df: DataFrame, columns: Sequence[str], fills: dict[str, float | None]) -> DataFrame:
    """Mean and population std of each column after filling nulls; a zero std scales by 1.

    Columns whose fill is null (no value at all) are skipped. One aggregate pass.
    """
    use = [c for c in columns if fills.get(c) is not None]
    if not use:
        return df.sparkSession.createDataFrame([], "column_name string, mean double, scale double")
    filled = {c: F.coalesce(col_of(c).cast("double"), F.lit(float(fills[c]))) for c in use}
    aggs = []
    for i, c in enumerate(use):
        aggs += [F.avg(filled[c]).alias(f"m{i}"), F.stddev_pop(filled[c]).alias(f"s{i}")]
    row = df.agg(*aggs)
    pairs = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"m{i}").alias("mean"),
                F.when(F.col(f"s{i}") == 0, F.lit(1.0)).otherwise(F.col(f"s{i}")).alias("scale"),
            )
            for i, c in enumerate(use)
        ]
    )
    return row.select(F.explode(pairs).alias("x")).select("x.*")


def balanced_weights(df: DataFrame, label: str = "label") -> DataFrame:
    """Row weight per class, ``n / (2 n_class)``, so both classes weigh the same in total."""
    counts = df.where(F.col(label).isNotNull()).groupBy(label).agg(F.count(F.lit(1)).alias("n_rows"))
    total = F.sum("n_rows").over(Window.partitionBy())
    return counts.select(
        F.col(label).cast("int").alias("label"), "n_rows", (total / (2.0 * F.col("n_rows"))).alias("weight")
    )


def weight_column(label: Column, n_pos: int, n_neg: int) -> Column:
    """Balanced weight expression from known class counts."""
    n = n_pos + n_neg
    wp = n / (2.0 * n_pos) if n_pos else 0.0
    wn = n / (2.0 * n_neg) if n_neg else 0.0
    return F.when(label == 1, F.lit(wp)).otherwise(F.lit(wn))

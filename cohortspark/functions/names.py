"""Header handling: normalise sheet headers and resolve canonical names through alias lists.

Resolution happens on the driver against ``df.schema`` (names only, no data), and the
result is one typed ``select``. The mapping itself is returned as data so jobs can
report which raw column fed each canonical one.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def quote(name: str) -> str:
    """Backtick-quote a raw column name so spaces, dots and symbols are safe."""
    return "`" + name.replace("`", "``") + "`"


def col_of(name: str) -> Column:
    return F.col(quote(name))


def trim_name(name: str) -> str:
    return name.strip()


def snake_name(name: str) -> str:
    """Trim, lower-case and replace each single whitespace character by ``_``."""
    return re.sub(r"\s", "_", name.strip().lower())


def snake_name_collapsed(name: str) -> str:
    """Trim, replace each whitespace run by ``_`` and lower-case."""
    return re.sub(r"\s+", "_", name.strip()).lower()


def resolve_alias(columns: Sequence[str], aliases: Sequence[str]) -> str | None:
    """First alias, in alias order, naming a column (headers trimmed, case-insensitive).

    Returns the header as it reads in the table, or None.
    """
    lookup: dict[str, str] = {}
    for c in columns:
        lookup.setdefault(c.strip().lower(), c)
    for a in aliases:
        hit = lookup.get(a.strip().lower())
        if hit is not None:
            return hit
    return None


def resolve_fuzzy(columns: Sequence[str], aliases: Sequence[str]) -> tuple[str | None, str]:
    """Exact-then-substring resolution over normalised headers.

    Every alias is first compared for equality against every header in column order;
    failing that, the same loops test containment of the alias in the header.
    Returns ``(header as read, match kind)`` with kind ``exact``, ``substring`` or ``none``.
    """
    normed = [(snake_name_collapsed(c), c) for c in columns]
    wanted = [snake_name_collapsed(a) for a in aliases]
    for a in wanted:
        for n, raw in normed:
            if n == a:
                return raw, "exact"
    for a in wanted:
        for n, raw in normed:
            if a in n:
                return raw, "substring"
    return None, "none"


def resolve_targets(columns: Sequence[str], targets: dict[str, Sequence[str]]) -> dict[str, str | None]:
    """Canonical target -> raw header (or None) for every target, in target order."""
    return {t: resolve_alias(columns, a) for t, a in targets.items()}


def mapping_frame(spark: SparkSession, mapping: dict[str, str | None], extra: dict[str, str] | None = None) -> DataFrame:
    """A (target, source[, extra]) DataFrame of a resolved mapping, in target order."""
    if extra is None:
        rows = [(t, s) for t, s in mapping.items()]
        return spark.createDataFrame(rows, "target string, source string")
    rows = [(t, s, extra[t]) for t, s in mapping.items()]
    return spark.createDataFrame(rows, "target string, source string, match_kind string")


def first_of_each_name(df: DataFrame) -> DataFrame:
    """Keep the first of same-named columns (positional rename, then select)."""
    names = df.columns
    seen: set[str] = set()
    keep: list[int] = []
    for i, n in enumerate(names):
        if n not in seen:
            seen.add(n)
            keep.append(i)
    if len(keep) == len(names):
        return df
    tmp = [f"_c{i}" for i in range(len(names))]
    renamed = df.toDF(*tmp)
    return renamed.select([F.col(tmp[i]).alias(names[i]) for i in keep])


def present(df: DataFrame, names: Iterable[str]) -> list[str]:
    """The listed names that exist in ``df`` (case-sensitive), in list order."""
    have = set(df.columns)
    return [n for n in names if n in have]


HEADER_STYLES = {"trim": trim_name, "snake": snake_name, "snake_collapsed": snake_name_collapsed}


def normalize_headers(df: DataFrame, style: str = "trim") -> DataFrame:
    """Rename every column by a header style: ``trim``; ``snake`` (trim, lower-case, each
    whitespace character to ``_``); ``snake_collapsed`` (whitespace runs to one ``_``)."""
    fn = HEADER_STYLES[style]
    return df.toDF(*[fn(c) for c in df.columns])


def align_columns(df: DataFrame, names: Sequence[str], keep: Sequence[str] = ()) -> tuple[DataFrame, list[str]]:
    """Project ``df`` to ``keep`` plus the ordered ``names``; absent names become null doubles
    and extra columns are dropped. Returns the frame and the names that were absent."""
    have = set(df.columns)
    missing = [n for n in names if n not in have]
    cols = [col_of(k) for k in keep] + [
        col_of(n) if n in have else F.lit(None).cast("double").alias(n) for n in names
    ]
    return df.select(cols), missing

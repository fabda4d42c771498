"""Exact and approximate quantiles that scale to tables far larger than one task's memory.

``F.percentile`` is exact but merges a map of every distinct value into one task, which
fails for billions of distinct totals. :func:`exact_quantiles` instead brackets each target
rank with ``percentile_approx`` (Greenwald-Khanna), counts the rows below each bracket, and
reads the two neighbouring ranks from the few distinct values inside it. Every pass is a
distributed aggregate; only a handful of scalars reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablecare.functions.numeric import present

DEFAULT_ACCURACY = 10_000
# Largest number of bracket rows read exactly in the last pass.
MAX_BRACKET_ROWS = 2_000_000


def _value(df: DataFrame, c: str) -> Column:
    dtype = df.schema[c].dataType.typeName()
    v = F.col(c).cast("double")
    return present(v) if dtype in ("double", "float") else v


def _lerp(a: float, b: float, t: float) -> float:
    """Linear interpolation as NumPy does it (from the nearer end, for accuracy)."""
    d = b - a
    return b - d * (1.0 - t) if t >= 0.5 else a + d * t


class _Target:
    def __init__(self, col: str, pos: float, n: int):
        self.col, self.n = col, n
        self.k = int(math.floor(pos))
        self.frac = pos - self.k
        self.k_hi = min(self.k + 1, n - 1)
        self.lo: float | None = None   # None: unbounded
        self.hi: float | None = None
        self.below = 0
        self.size = n

    def covered(self, below: int, upto: int) -> bool:
        return below <= self.k and self.k_hi < upto


def _in_bracket(v: Column, lo, hi) -> Column:
    cond = v.isNotNull()
    if lo is not None:
        cond = cond & (v >= F.lit(lo))
    if hi is not None:
        cond = cond & (v <= F.lit(hi))
    return cond


def _count_brackets(df: DataFrame, targets: list[_Target], proposals: list[tuple]) -> list:
    exprs = []
    for i, (t, (lo, hi)) in enumerate(zip(targets, proposals)):
        v = _value(df, t.col)
        below = F.count_if(v < F.lit(lo)) if lo is not None else F.lit(0)
        upto = F.count_if(v <= F.lit(hi)) if hi is not None else F.count(v)
        exprs += [below.cast("long").alias(f"b{i}"), upto.cast("long").alias(f"u{i}")]
    row = df.agg(*exprs).first()
    return [(row[f"b{i}"], row[f"u{i}"]) for i in range(len(targets))]


def _approx_bounds(df: DataFrame, targets: list[_Target], accuracy: int) -> list[tuple]:
    """Propose a narrower bracket for each target with one approximate pass."""
    margin = 3.0 / accuracy
    exprs = []
    for i, t in enumerate(targets):
        v = _value(df, t.col)
        inside = F.when(_in_bracket(v, t.lo, t.hi), v)
        qa = (t.k - t.below) / t.size - margin
        qb = (t.k_hi - t.below + 1) / t.size + margin
        qa, qb = max(qa, 0.0), min(qb, 1.0)
        exprs.append(F.percentile_approx(inside, [qa, qb], accuracy).alias(f"a{i}"))
    row = df.agg(*exprs).first()
    out = []
    for i, t in enumerate(targets):
        qa = (t.k - t.below) / t.size - margin
        qb = (t.k_hi - t.below + 1) / t.size + margin
        a = row[f"a{i}"]
        lo = t.lo if qa <= 0.0 or a is None else a[0]
        hi = t.hi if qb >= 1.0 or a is None else a[1]
        out.append((lo, hi))
    return out


def _narrow(df: DataFrame, targets: list[_Target], accuracy: int) -> None:
    proposals = _approx_bounds(df, targets, accuracy)
    counts = _count_brackets(df, targets, proposals)
    for t, (lo, hi), (below, upto) in zip(targets, proposals, counts):
        # Keep each proposed side only if the target ranks stay inside; else keep the old one.
        if below > t.k:
            lo, below = t.lo, t.below
        if upto <= t.k_hi:
            hi, upto = t.hi, t.below + t.size
        if lo is not None and t.lo is not None and lo < t.lo:
            lo = t.lo
        t.lo, t.hi, t.below, t.size = lo, hi, below, upto - below


def neighbours_at(values: DataFrame, rank: int, levels: int = 4096) -> tuple[float, float]:
    """The values at ``rank`` (from 0, ascending) and after it in a one-column frame of doubles
    without missing ones; at the last rank both are the greatest.

    They are found by counting alone: each pass counts the values in ``levels`` steps between the
    least and the greatest one left and goes on inside the step that holds the rank. A value that
    is repeated very often is only counted, and no task sorts or gathers values.
    """
    v = F.col(values.columns[0])
    low, high = values.agg(F.min(v), F.max(v)).first()
    while low < high:
        step = max(high / levels - low / levels, 5e-324)
        level = F.least(F.floor((v - low) / step), F.lit(levels - 1))
        rows = (values.where(v.between(low, high)).groupBy(level.alias("level"))
                .agg(F.count(F.lit(1)).alias("n"), F.min(v).alias("low"), F.max(v).alias("high"))
                .orderBy("level").collect())
        at = 0
        while rank >= rows[at]["n"] and at + 1 < len(rows):
            rank -= rows[at]["n"]
            at += 1
        low, high = rows[at]["low"], rows[at]["high"]
        if rank >= rows[at]["n"] - 1:
            return high, rows[at + 1]["low"] if at + 1 < len(rows) else high
    return low, low


def _read_ranks(df: DataFrame, targets: list[_Target]) -> list[tuple[float, float]]:
    """Values at ranks k and k+1 of each target, from the distinct values in its bracket.

    Targets sharing a column and bracket share one bracket id. One scan tags each value
    with the ids of the brackets holding it; a window per bracket id then walks at most the
    bracket's distinct values.
    """
    ids: dict[tuple, int] = {}
    for t in targets:
        ids.setdefault((t.col, t.lo, t.hi), len(ids))
    tagged = []
    for (col, lo, hi), j in ids.items():
        v = _value(df, col)
        tagged.append(F.when(_in_bracket(v, lo, hi),
                             F.struct(F.lit(j).alias("t"), v.alias("v"))))
    exploded = df.select(F.explode(F.array(*tagged)).alias("e")).where(F.col("e").isNotNull())
    grouped = exploded.groupBy(F.col("e.t").alias("t"), F.col("e.v").alias("v")).count()
    w = Window.partitionBy("t").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    cum = grouped.withColumn("upto", F.sum("count").over(w))
    cum = cum.withColumn("from", F.col("upto") - F.col("count"))
    wanted = {}
    for t in targets:
        j = ids[(t.col, t.lo, t.hi)]
        wanted.setdefault(j, set()).update({t.k - t.below, t.k_hi - t.below})
    conds = None
    for j, ranks in wanted.items():
        for r in ranks:
            c = (F.col("t") == j) & (F.col("from") <= r) & (F.col("upto") > r)
            conds = c if conds is None else conds | c
    picked = cum.where(conds).select("t", "v", "from", "upto").collect()

    def at(j: int, rank: int) -> float:
        for row in picked:
            if row["t"] == j and row["from"] <= rank < row["upto"]:
                return row["v"]
        raise RuntimeError("quantile rank not found in its bracket")

    result = []
    for t in targets:
        j = ids[(t.col, t.lo, t.hi)]
        result.append((at(j, t.k - t.below), at(j, t.k_hi - t.below)))
    return result


def _neighbours(df: DataFrame, targets: list[_Target], accuracy: int,
                max_bracket_rows: int) -> list[tuple[float, float]]:
    """Values at ranks k and k+1 of each target."""
    wide = [t for t in targets if t.size > max_bracket_rows]
    if wide:
        _narrow(df, wide, accuracy)
    # What one approximate pass leaves wide, as a very common value does, is settled by counting.
    counted = {id(t): neighbours_at(df.select(_value(df, t.col).alias("v")).where(
        _in_bracket(F.col("v"), t.lo, t.hi)), t.k - t.below) for t in targets if t.size > max_bracket_rows}
    read = [t for t in targets if id(t) not in counted]
    found = iter(_read_ranks(df, read) if read else [])
    return [counted[id(t)] if id(t) in counted else next(found) for t in targets]


def values_at_ranks(df: DataFrame, cols: Sequence[str], ranks: Sequence[int], n: int,
                    max_bracket_rows: int = MAX_BRACKET_ROWS) -> dict[str, list[float]]:
    """The value at each rank (from 0, ascending) of each column, all ``n`` values being present."""
    targets = [_Target(c, rank, n) for c in cols for rank in ranks]
    found = iter(_neighbours(df, targets, DEFAULT_ACCURACY, max_bracket_rows))
    return {c: [next(found)[0] for _ in ranks] for c in cols}


def exact_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float],
                    accuracy: int = DEFAULT_ACCURACY,
                    max_bracket_rows: int = MAX_BRACKET_ROWS,
                    present_counts: dict[str, int] | None = None) -> dict[str, list[float | None]]:
    """Exact quantiles of each column at each probability, skipping NULL and NaN.

    They are interpolated linearly at zero-based rank ``p * (n - 1)``, as NumPy and pandas
    do: for 1, 2, 3, 10 the quartiles are 1.75, 2.5 and 4.75. A column without any present
    value gives None. Returns ``{column: [value per probability]}``. ``present_counts``
    gives the number of present values per column when already known, saving a pass.
    """
    cols = list(cols)
    if not cols:
        return {}
    if present_counts is not None and all(c in present_counts for c in cols):
        counts = {f"n{i}": present_counts[c] for i, c in enumerate(cols)}
    else:
        counts = df.agg(*[F.count(_value(df, c)).alias(f"n{i}")
                          for i, c in enumerate(cols)]).first()
    targets = []
    for i, c in enumerate(cols):
        n = counts[f"n{i}"]
        if n:
            targets += [_Target(c, float(p) * (n - 1), n) for p in probs]
    ranks = _neighbours(df, targets, accuracy, max_bracket_rows)
    out: dict[str, list[float | None]] = {c: [None] * len(probs) for c in cols}
    j = 0
    for i, c in enumerate(cols):
        if counts[f"n{i}"]:
            for pi in range(len(probs)):
                t = targets[j]
                a, b = ranks[j]
                out[c][pi] = float(a) if t.frac == 0 or a == b else _lerp(float(a), float(b), t.frac)
                j += 1
    return out


def exact_quantile(df: DataFrame, col: str, p: float) -> float | None:
    return exact_quantiles(df, [col], [p])[col][0]


def iqr_fences(q1: float | None, q3: float | None, k: float = 1.5) -> tuple:
    """Lower and upper fences ``Q1 - k*IQR`` and ``Q3 + k*IQR``; None without data."""
    if q1 is None or q3 is None:
        return None, None
    iqr = q3 - q1
    return q1 - k * iqr, q3 + k * iqr


def outside(c: Column, lo: float | None, hi: float | None) -> Column:
    """True when the value lies strictly outside the fences; false when missing."""
    if lo is None:
        return F.lit(False)
    return F.coalesce((c < F.lit(lo)) | (c > F.lit(hi)), F.lit(False))

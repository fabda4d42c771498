"""Data-quality profiling: each operator returns a small DataFrame of counts or statistics.

Counts come from single-pass aggregates; distinct-tuple and per-key counts are two-level
aggregates (partial aggregation before the shuffle). Quantiles are exact (see
:mod:`tablecare.operators.quantiles`) and reach the plans as literals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, TimestampType

from tablecare.functions.dates import is_valid_date_text
from tablecare.functions.numeric import float_columns, is_missing, present, total_mismatch
from tablecare.functions.text import title_case, trim_outer
from tablecare.operators.keys import customer_stats, require_columns, tuple_counts
from tablecare.operators.quantiles import exact_quantiles, iqr_fences, outside
from tablecare.spec import SALES, SENTINEL_TEXTS, SalesSpec


def _long(rows: Sequence[tuple[str, Column]], name: str, value: str) -> Column:
    """An array of (name, value) structs, to explode a one-row aggregate into long form."""
    return F.explode(F.array(*[F.struct(F.lit(n).alias(name), v.alias(value))
                               for n, v in rows])).alias("_kv")


def missing_exprs(df: DataFrame, cols: Sequence[str]) -> list[tuple[str, Column]]:
    floats = float_columns(df)
    return [(c, F.count_if(is_missing(c, c in floats)).cast("long")) for c in cols]


def table_shape(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Row count and number of data columns."""
    return df.agg(F.count(F.lit(1)).alias("row_count"),
                  F.lit(len(cols)).cast("long").alias("column_count"))


def null_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Missing values (NULL, or NaN in floating columns) per column; zero counts left out."""
    require_columns(df, cols)
    agg = df.agg(_long(missing_exprs(df, cols), "column_name", "missing"))
    return agg.select("_kv.column_name", "_kv.missing").where(F.col("missing") > 0)


def null_rates(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Missing count and percentage per column, and a ``*`` row for all cells together."""
    require_columns(df, cols)
    rows = F.count(F.lit(1))
    exprs = missing_exprs(df, cols)
    total = sum((e for _, e in exprs), F.lit(0).cast("long"))
    structs = [F.struct(F.lit(c).alias("column_name"), e.alias("missing"),
                        F.try_divide(e * 100.0, rows).alias("missing_pct")) for c, e in exprs]
    structs.append(F.struct(F.lit("*").alias("column_name"), total.alias("missing"),
                            F.try_divide(total * 100.0, rows * len(cols)).alias("missing_pct")))
    return df.agg(F.explode(F.array(*structs)).alias("_kv")) \
        .select("_kv.column_name", "_kv.missing", "_kv.missing_pct")


def repeats(df: DataFrame, cols: Sequence[str], out: str) -> DataFrame:
    """One row: rows beyond the first of each distinct tuple of ``cols`` (NULL and NaN
    grouped as values), as the sum of (rows - 1) over the tuples."""
    return tuple_counts(df.select(*cols), cols).agg(
        F.coalesce(F.sum(F.col("_rows") - 1), F.lit(0)).cast("long").alias(out))


def duplicate_row_count(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows equal in every column of ``cols`` to another, earlier row."""
    require_columns(df, cols)
    return repeats(df, cols, "duplicate_rows")


def duplicate_key_count(df: DataFrame, keys: Sequence[str],
                        out: str = "duplicate_order_ids") -> DataFrame:
    """Rows beyond the first of each key value; NULL counts as one value."""
    require_columns(df, keys)
    return repeats(df, keys, out)


def dependency_violation_count(df: DataFrame, key: str, dependent: str,
                               out: str = "customer_ids_with_multiple_names") -> DataFrame:
    """Non-null key values whose rows carry two or more distinct non-null ``dependent``."""
    require_columns(df, [key, dependent])
    st = customer_stats(df, key, dependent, dependent)
    return st.agg(F.count_if(F.col("_name_min") != F.col("_name_max")).cast("long").alias(out))


def distinct_counts(df: DataFrame, key: str, name: str) -> DataFrame:
    require_columns(df, [key, name])
    return df.agg(F.count(F.lit(1)).alias("row_count"),
                  F.count_distinct(key).alias("distinct_customer_ids"),
                  F.count_distinct(name).alias("distinct_customer_names"))


def quartiles(df: DataFrame, cols: Sequence[str]) -> dict:
    return exact_quantiles(df, cols, [0.25, 0.5, 0.75])


def quartile_table(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Exact Q1, median and Q3 per column (NULL when the column has no present value)."""
    require_columns(df, cols)
    q = quartiles(df, cols)
    rows = [(c, *q[c]) for c in cols]
    return df.sparkSession.createDataFrame(
        rows, "column_name string, q1 double, median double, q3 double")


def fence_values(df: DataFrame, cols: Sequence[str], k: float = 1.5,
                 present_counts: dict | None = None) -> dict:
    q = exact_quantiles(df, cols, [0.25, 0.75], present_counts=present_counts)
    return {c: iqr_fences(q[c][0], q[c][1], k) for c in cols}


def fences_table(df: DataFrame, cols: Sequence[str], k: float = 1.5) -> DataFrame:
    require_columns(df, cols)
    f = fence_values(df, cols, k)
    return df.sparkSession.createDataFrame([(c, *f[c]) for c in cols],
                                           "column_name string, lower double, upper double")


def _outlier_exprs(df: DataFrame, fences: dict) -> list[tuple[str, Column]]:
    return [(c, F.count_if(outside(present(F.col(c).cast("double")), lo, hi)).cast("long"))
            for c, (lo, hi) in fences.items()]


def outlier_counts(df: DataFrame, cols: Sequence[str], k: float = 1.5) -> DataFrame:
    """Values strictly outside the IQR fences per column; zero counts are kept."""
    require_columns(df, cols)
    fences = fence_values(df, cols, k)
    return df.agg(_long(_outlier_exprs(df, fences), "column_name", "outliers")) \
        .select("_kv.column_name", "_kv.outliers")


def mismatch_count(df: DataFrame, spec: SalesSpec = SALES) -> DataFrame:
    s = spec
    require_columns(df, [s.quantity, s.unit_price, s.total_sales])
    return df.agg(F.count_if(total_mismatch(s.quantity, s.unit_price, s.total_sales,
                                            s.money_scale, s.mismatch_tolerance))
                  .cast("long").alias("total_sales_mismatches"))


def present_count_exprs(cols: Sequence[str]) -> list[Column]:
    """Counts of present (non-null, non-NaN) values, named ``present_<column>``; observe
    them while a table is written to spare the quantile pass that counts them."""
    return [F.count(present(F.col(c).cast("double"))).alias(f"present_{c}") for c in cols]


def profile(df: DataFrame, spec: SalesSpec = SALES, data_cols: Sequence[str] | None = None,
            duplicate_rows: int | None = None, present_counts: dict | None = None) -> DataFrame:
    """The full quality profile as rows ``(metric, column_name, value)``.

    ``data_cols`` are the columns profiled (default: the business columns that the table
    has). Checks whose columns are absent are skipped. ``duplicate_rows``, when already known,
    spares the shuffle that compares whole rows. ``present_counts``
    (column -> number of present values) spares one pass when already known.
    """
    s = spec
    cols = list(data_cols or [c for c in s.business if c in df.columns])
    require_columns(df, cols)
    has = set(cols)
    numeric = [c for c in s.numeric_columns if c in has]
    fences = fence_values(df, numeric, s.iqr_k, present_counts) if numeric else {}
    metrics: list[tuple[str, str, Column]] = [("rows", "", F.count(F.lit(1)))]
    metrics.append(("columns", "", F.lit(len(cols))))
    metrics += [("missing", c, e) for c, e in missing_exprs(df, cols)]
    if s.order_date in has:
        dtype = df.schema[s.order_date].dataType
        text = F.when(F.count_if(F.col(s.order_date).isNull()) == 0, 1).otherwise(0) \
            if isinstance(dtype, StringType) else F.lit(0)
        metrics.append(("order_date_is_text", "", text))
    if {s.customer_id, s.customer_name} <= has:
        metrics.append(("distinct_customer_ids", "", F.count_distinct(s.customer_id)))
        metrics.append(("distinct_customer_names", "", F.count_distinct(s.customer_name)))
    for c, (lo, hi) in fences.items():
        metrics.append(("outliers", c, F.count_if(outside(present(F.col(c).cast("double")),
                                                          lo, hi))))
        metrics.append(("lower_fence", c, F.lit(lo)))
        metrics.append(("upper_fence", c, F.lit(hi)))
    if {s.quantity, s.unit_price, s.total_sales} <= has:
        metrics.append(("total_sales_mismatches", "",
                        F.count_if(total_mismatch(s.quantity, s.unit_price, s.total_sales,
                                                  s.money_scale, s.mismatch_tolerance))))
    if duplicate_rows is not None:
        metrics.append(("exact_duplicate_rows", "", F.lit(duplicate_rows)))
    rows = F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.lit(c).alias("column_name"),
                                        e.cast("double").alias("value"))
                               for m, c, e in metrics]))
    out = df.agg(rows.alias("_r")).select("_r.*")
    # Metrics that need their own grouping, each a one-row aggregate in long form. Unless
    # the copies are already counted they all derive from one table of per-tuple row counts (each tuple
    # holds the order ID, customer ID and name), so the rows are shuffled once for all.
    extra = []
    tc = tuple_counts(df, cols) if duplicate_rows is None else None
    if tc is not None:
        extra.append(("exact_duplicate_rows",
                      tc.agg(F.coalesce(F.sum(F.col("_rows") - 1), F.lit(0)).alias("v"))))
    if s.order_id in has:
        if tc is not None:
            per_id = tc.groupBy(s.order_id).agg(F.sum("_rows").alias("_n"))
            extra.append(("duplicate_order_ids",
                          per_id.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("v"))))
        else:
            extra.append(("duplicate_order_ids", repeats(df, [s.order_id], "v")))
    if {s.customer_id, s.customer_name} <= has:
        source = tc if tc is not None else df
        extra.append(("customer_ids_with_multiple_names",
                      dependency_violation_count(source, s.customer_id, s.customer_name, "v")))
    for metric, one in extra:
        out = out.unionByName(one.select(F.lit(metric).alias("metric"),
                                         F.lit("").alias("column_name"),
                                         F.col("v").cast("double").alias("value")))
    return out.where((F.col("metric") != "missing") | (F.col("value") > 0))


def compare_profiles(raw: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Two profiles side by side; a side without a ``missing`` row has 0 there."""
    r = raw.withColumnRenamed("value", "raw")
    c = cleaned.withColumnRenamed("value", "cleaned")
    j = r.join(c, ["metric", "column_name"], "full_outer")
    zero = F.col("metric") == "missing"
    return j.select("metric", "column_name",
                    F.when(zero, F.coalesce("raw", F.lit(0.0))).otherwise(F.col("raw")).alias("raw"),
                    F.when(zero, F.coalesce("cleaned", F.lit(0.0))).otherwise(F.col("cleaned"))
                    .alias("cleaned"))


def duplicate_key_groups(df: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Each key value held by several rows, with its row count and distinct row count.

    Two aggregates: rows are first counted per distinct tuple (which includes the key), then
    per key, so a key on a third of all rows is combined on the map side at both levels.
    """
    require_columns(df, list(keys) + list(cols))
    per_tuple = tuple_counts(df, list(dict.fromkeys(list(keys) + list(cols))))
    return (per_tuple.groupBy(*keys)
            .agg(F.sum("_rows").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
            .where(F.col("rows") > 1))


def date_validity(df: DataFrame, col: str, fmt: str = "yyyy-M-d") -> DataFrame:
    require_columns(df, [col])
    valid = is_valid_date_text(col, fmt)
    return df.agg(F.count_if(valid).cast("long").alias("valid"),
                  F.count_if(F.col(col).isNotNull() & ~valid).cast("long").alias("invalid"),
                  F.count_if(F.col(col).isNull()).cast("long").alias("missing"))


def text_hygiene(df: DataFrame, cols: Sequence[str],
                 tokens: Sequence[str] = SENTINEL_TEXTS) -> DataFrame:
    """Per text column: values with outer white space, placeholder values, and other values
    whose trimmed form is not in word-wise title case."""
    require_columns(df, cols)
    structs = []
    for c in cols:
        t = trim_outer(c)
        placeholder = F.col(c).isNotNull() & t.isin(list(tokens))
        structs.append(F.struct(
            F.lit(c).alias("column_name"),
            F.count_if(F.col(c) != t).cast("long").alias("padded"),
            F.count_if(placeholder).cast("long").alias("placeholder"),
            F.count_if(F.col(c).isNotNull() & ~placeholder & (t != title_case(t)))
            .cast("long").alias("miscased")))
    return df.agg(F.explode(F.array(*structs)).alias("_kv")).select("_kv.*")


def outlier_impact(df: DataFrame, col: str, k: float = 1.5) -> DataFrame:
    """Low and high outliers: rows, share of present values, revenue, share of revenue."""
    require_columns(df, [col])
    lo, hi = fence_values(df, [col], k)[col]
    v = present(F.col(col).cast("double"))
    n = F.count(v)
    total = F.sum(v)
    sides = []
    for side, cond in (("low", v < F.lit(lo) if lo is not None else F.lit(False)),
                       ("high", v > F.lit(hi) if hi is not None else F.lit(False))):
        rows = F.count_if(F.coalesce(cond, F.lit(False))).cast("long")
        rev = F.coalesce(F.sum(F.when(cond, v)), F.lit(0.0))
        sides.append(F.struct(F.lit(side).alias("side"), rows.alias("rows"),
                              F.try_divide(rows.cast("double"), n).alias("row_share"),
                              rev.alias("revenue"), F.try_divide(rev, total).alias("revenue_share")))
    return df.agg(F.explode(F.array(*sides)).alias("_kv")).select("_kv.*")


def mapping_cardinality(df: DataFrame, a: str, b: str,
                        names: tuple[str, str] = ("a_with_several_b", "b_with_several_a")
                        ) -> DataFrame:
    """Counts of ``a`` values seen with several ``b`` values and the reverse, and whether
    the two map one to one. Rows with a NULL in either column are ignored."""
    require_columns(df, [a, b])
    pairs = df.where(F.col(a).isNotNull() & F.col(b).isNotNull()).select(a, b).distinct()
    ab = pairs.groupBy(a).count().agg(F.count_if(F.col("count") > 1).alias("n")) \
        .select(F.lit(0).alias("side"), "n")
    ba = pairs.groupBy(b).count().agg(F.count_if(F.col("count") > 1).alias("n")) \
        .select(F.lit(1).alias("side"), "n")
    both = ab.unionByName(ba).agg(
        F.sum(F.when(F.col("side") == 0, F.col("n"))).cast("long").alias(names[0]),
        F.sum(F.when(F.col("side") == 1, F.col("n"))).cast("long").alias(names[1]))
    return both.withColumn("one_to_one", (F.col(names[0]) == 0) & (F.col(names[1]) == 0))

"""The sales cleaning pipeline: raw order rows to the analysis-ready table.

Order matters and is kept: copies are removed on raw values first, then text is cleaned and
dates parsed; keys, fills, identity flags, total repairs and outlier flags all see only the
surviving, already cleaned rows. Every step flags instead of deleting.

Plan shape: one aggregate removes copies; the kept, row-cleaned rows are written once as
Parquet under the checkpoint folder because several passes read them. Statistics (median
age, quartiles of the repaired totals) are exact and reach the plan as literals. The
surrogate key is numbered in bounded buckets, and per-order-ID and per-customer results
are aggregates attached with skew-safe joins, both on a narrow (position, keys)
projection that is joined back to the wide rows once, so no step gathers a large group
into one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecare.functions.dates import calendar_columns, parse_date
from tablecare.functions.numeric import band, present, recomputed_total, total_mismatch
from tablecare.functions.text import clean_text
from tablecare.operators.keys import (add_surrogate_key, attach_customer_stats,
                                      drop_exact_duplicates, flag_duplicate_keys,
                                      require_columns)
from tablecare.operators.quantiles import exact_quantiles, iqr_fences, outside
from tablecare.session import materialize, observed
from tablecare.spec import SALES, SalesSpec


@dataclass
class CleaningStats:
    median_age: float | None
    age_fill: int | None
    total_q1: float | None
    total_median: float | None
    total_q3: float | None
    lower_fence: float | None
    upper_fence: float | None


@dataclass
class Prepared:
    """Kept, row-cleaned rows (materialized) and the statistics the later steps use."""
    raw: DataFrame
    base: DataFrame
    stats: CleaningStats
    spec: SalesSpec
    kept_rows: int | None = None
    raw_rows: int | None = None
    raw_present: dict | None = None
    extra: tuple[str, ...] = ()


def check_input(raw: DataFrame, spec: SalesSpec = SALES) -> None:
    """Fail before any work when a business column or the position column is absent."""
    require_columns(raw, list(spec.business) + [spec.position], "cleaning")


def extra_columns(raw: DataFrame, spec: SalesSpec = SALES) -> tuple[str, ...]:
    """Data columns that the job does not know. They count in the copy test and are carried
    through unchanged; position, lineage and columns that the job itself derives are not."""
    known = {spec.position, *spec.lineage, *spec.enriched_columns}
    return tuple(c for c in raw.columns if c not in known)


def row_cleaned(kept: DataFrame, spec: SalesSpec = SALES) -> DataFrame:
    """The row-local cleaning steps over kept rows, with helper flags for the audit.

    Text is trimmed, placeholders nulled and (except names) title-cased; dates parsed; the
    city gap flagged and filled after text cleaning; totals repaired. ``age`` keeps its raw
    value (NaN made NULL) until the median is known.
    """
    s = spec
    text = {c: clean_text(c, s.sentinels, c in s.recased_columns) for c in s.text_columns}
    out = kept.withColumns(text)
    city_missing = F.col(s.city).isNull()
    mismatch = total_mismatch(s.quantity, s.unit_price, s.total_sales, s.money_scale,
                              s.mismatch_tolerance)
    return out.withColumns({
        s.order_date: parse_date(s.order_date, s.date_format),
        s.age: present(s.age),
        "_age_missing": present(s.age).isNull(),
        "_city_missing": city_missing,
        s.city: F.coalesce(F.col(s.city), F.lit(s.city_fill)),
        "_repaired": mismatch,
        s.total_sales: F.when(mismatch, recomputed_total(s.quantity, s.unit_price,
                                                         s.money_scale))
                        .otherwise(F.col(s.total_sales)),
    })


def cleaned_rows(raw: DataFrame, spec: SalesSpec = SALES) -> DataFrame:
    """Kept rows after the row-local cleaning steps (lazy; no flags, keys or fills that need
    a statistic). Enough for checks that only look at cleaned values."""
    check_input(raw, spec)
    data = [*spec.business, *extra_columns(raw, spec)]
    return row_cleaned(drop_exact_duplicates(raw, data, spec.position), spec)


def prepare(raw: DataFrame, spec: SalesSpec = SALES) -> Prepared:
    """Remove copies, clean rows, materialize them and compute the shared statistics."""
    check_input(raw, spec)
    from pyspark.sql import Observation
    raw_obs = Observation("raw-rows")
    extra = extra_columns(raw, spec)
    kept = drop_exact_duplicates(raw, [*spec.business, *extra], spec.position, copies="_copies")
    # Raw rows are counted by the copies of each kept row, in the stage that writes them: a map
    # task that runs again after a lost executor then counts nothing twice.
    copies = F.col("_copies")
    raw_exprs = [F.coalesce(F.sum(copies), F.lit(0)).alias("n")] + \
        [F.coalesce(F.sum(F.when(present(F.col(c).cast("double")).isNotNull(), copies)), F.lit(0))
         .alias(c) for c in spec.numeric_columns]
    cleaned = row_cleaned(kept.observe(raw_obs, *raw_exprs), spec).drop("_copies")
    base, m = materialize(cleaned, "cleaned-rows", observe=[
        F.count(F.lit(1)).alias("rows"),
        F.count(F.col(spec.age)).alias("ages"),
        F.count(present(spec.total_sales)).alias("totals")])
    q = exact_quantiles(base, [spec.age, spec.total_sales], [0.25, 0.5, 0.75],
                        present_counts={spec.age: m["ages"], spec.total_sales: m["totals"]})
    median_age = q[spec.age][1]
    q1, qm, q3 = q[spec.total_sales]
    lo, hi = iqr_fences(q1, q3, spec.iqr_k)
    stats = CleaningStats(median_age, None if median_age is None else int(median_age),
                          q1, qm, q3, lo, hi)
    if spec.high_value_quantile not in (0.25, 0.5, 0.75):
        stats.total_q3 = exact_quantiles(base, [spec.total_sales],
                                         [spec.high_value_quantile])[spec.total_sales][0]
    seen = observed(raw_obs, kept, raw_exprs)
    return Prepared(raw, base, stats, spec, m["rows"], seen["n"],
                    {c: seen[c] for c in spec.numeric_columns}, extra)


def with_row_features(t: DataFrame, p: Prepared, enrich: bool = True) -> DataFrame:
    """Filled ages, gap and outlier flags and (with ``enrich``) calendar, age band and
    high-value columns: all that needs only the row itself and the table's statistics."""
    s, st, o = p.spec, p.stats, p.spec.out
    total = present(s.total_sales)
    # try_cast: an age beyond the range of a long becomes NULL instead of failing the job.
    age = F.coalesce(F.col(s.age), F.lit(st.median_age).cast("double")).try_cast("long")
    t = t.withColumns({
        s.age: age,
        o["age_missing"]: F.col("_age_missing"),
        o["city_missing"]: F.col("_city_missing"),
        o["outlier_flag"]: outside(total, st.lower_fence, st.upper_fence),
    })
    if not enrich:
        return t
    high = F.lit(False) if st.total_q3 is None else \
        F.coalesce(total > F.lit(st.total_q3), F.lit(False))
    t = t.withColumns(calendar_columns(F.col(s.order_date), o))
    return t.withColumns({o["age_group"]: band(s.age, s.age_bands), o["high_value"]: high})


def featured_rows(raw: DataFrame, spec: SalesSpec = SALES) -> DataFrame:
    """Kept rows with every feature except keys and per-key flags, so without any join."""
    p = prepare(raw, spec)
    return with_row_features(p.base, p)


def assemble(p: Prepared, enrich: bool = True, keep_helpers: bool = False) -> DataFrame:
    """Attach keys, flags and (with ``enrich``) features to the prepared rows."""
    s, o = p.spec, p.spec.out
    # Keys, per-key flags and counts are computed on a narrow projection (position and the
    # two keys), so the wide rows are shuffled once, for the final join on position.
    # Statistics are counted from the materialized rows, not from the joined plan.
    k = p.base.select(s.position, s.order_id, s.customer_id)
    k = add_surrogate_key(k, s.position, o["row_uid"], s.uid_prefix, s.uid_width)
    k = flag_duplicate_keys(k, [s.order_id], o["duplicate_key_flag"], source=p.base,
                            total_rows=p.kept_rows)
    k = attach_customer_stats(k, s.customer_id, s.customer_name, s.order_id,
                              o["identity_flag"], o["order_count"] if enrich else None,
                              source=p.base, total_rows=p.kept_rows)
    k = k.drop(s.order_id, s.customer_id)
    t = with_row_features(p.base.join(k, s.position), p, enrich)
    cols = s.enriched_columns if enrich else s.cleaned_columns
    helpers = ["_repaired"] if keep_helpers else []
    return t.select(s.position, *cols, *p.extra, *helpers)


def clean_order_rows(raw: DataFrame, spec: SalesSpec = SALES) -> DataFrame:
    """Cleaned table: position, the 18 cleaned columns and any extra ones, one row per kept row."""
    return assemble(prepare(raw, spec), enrich=False)


def enrich_order_rows(raw: DataFrame, spec: SalesSpec = SALES) -> DataFrame:
    """Analysis-ready table: position, the 27 cleaned and derived columns and any extra ones."""
    return assemble(prepare(raw, spec), enrich=True)


def audit_frame(spark, counts: dict, stats: CleaningStats, spec: SalesSpec = SALES) -> DataFrame:
    """The cleaning audit as a table from already computed counts."""
    rows = [
        ("duplicate_rows_dropped", counts["dropped"], None),
        ("duplicate_order_id_rows", counts["dup_keys"], None),
        ("ages_filled", counts["ages"], None if stats.age_fill is None else str(stats.age_fill)),
        ("cities_filled", counts["cities"], spec.city_fill),
        ("identity_conflict_rows", counts["identity"], None),
        ("totals_repaired", counts["repaired"], None),
        ("total_sales_outliers", counts["outliers"], None),
    ]
    return spark.createDataFrame(rows, "step string, rows_affected bigint, fill_value string")


def audit_exprs(spec: SalesSpec = SALES) -> list:
    """Aggregate expressions counting what each step changed, over an assembled table
    that keeps the ``_repaired`` helper."""
    o = spec.out
    return [
        F.count(F.lit(1)).alias("kept"),
        F.count_if(F.col(o["duplicate_key_flag"])).alias("dup_keys"),
        F.count_if(F.col(o["age_missing"])).alias("ages"),
        F.count_if(F.col(o["city_missing"])).alias("cities"),
        F.count_if(F.col(o["identity_flag"])).alias("identity"),
        F.count_if(F.col("_repaired")).alias("repaired"),
        F.count_if(F.col(o["outlier_flag"])).alias("outliers"),
    ]


def cleaning_audit(raw: DataFrame, spec: SalesSpec = SALES) -> DataFrame:
    """Seven rows: how many rows each cleaning step dropped, flagged, filled or repaired."""
    p = prepare(raw, spec)
    table = assemble(p, enrich=False, keep_helpers=True)
    row = table.agg(*audit_exprs(spec)).first().asDict()
    row["dropped"] = p.raw_rows - row["kept"]
    return audit_frame(raw.sparkSession, row, p.stats, spec)

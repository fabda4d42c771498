"""Quality-profile jobs over the stored order rows, and their DuckDB statements.

Each job takes the session and the folder holding the tables. The ``*_SQL`` constants
state the same result over a view ``order_rows``; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecare.functions.dates import is_valid_date_text, parse_date
from tablecare.functions.numeric import float_columns, is_missing, total_mismatch
from tablecare.functions.text import clean_text
from tablecare.operators import dependencies
from tablecare.operators import profile as P
from tablecare.plans import pipeline
from tablecare.plans import sql_text as Q
from tablecare.session import materialize
from tablecare.sources.tables import order_rows
from tablecare.spec import SALES

S = SALES
BUSINESS = list(S.business)
NUMERIC = list(S.numeric_columns)
_FLOATS = ("age", "unit_price", "total_sales")


def _miss_sql(c: str) -> str:
    return f"({c} IS NULL OR isnan({c}))" if c in _FLOATS else f"({c} IS NULL)"


def table_shape(spark: SparkSession, folder: str) -> DataFrame:
    return P.table_shape(order_rows(spark, folder), BUSINESS)


TABLE_SHAPE_SQL = "SELECT count(*) AS row_count, CAST(12 AS BIGINT) AS column_count FROM order_rows"


def null_counts(spark: SparkSession, folder: str) -> DataFrame:
    return P.null_counts(order_rows(spark, folder), BUSINESS)


NULL_COUNTS_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {_miss_sql(c)}) AS missing FROM order_rows"
    for c in S.business) + ") WHERE missing > 0"


def null_rates(spark: SparkSession, folder: str) -> DataFrame:
    return P.null_rates(order_rows(spark, folder), BUSINESS)


NULL_RATES_SQL = "WITH m AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {_miss_sql(c)}) AS missing, "
    f"count(*) AS n FROM order_rows" for c in S.business) + """)
SELECT column_name, missing, 100.0 * missing / n AS missing_pct FROM m
UNION ALL SELECT '*', CAST(sum(missing) AS BIGINT), 100.0 * sum(missing) / (12 * max(n)) FROM m"""


def duplicate_row_count(spark: SparkSession, folder: str) -> DataFrame:
    return P.duplicate_row_count(order_rows(spark, folder), BUSINESS)


DUPLICATE_ROW_COUNT_SQL = f"""
SELECT (SELECT count(*) FROM order_rows) -
       (SELECT count(*) FROM (SELECT DISTINCT {Q.BUSINESS} FROM order_rows)) AS duplicate_rows"""


def duplicate_order_id_count(spark: SparkSession, folder: str) -> DataFrame:
    return P.duplicate_key_count(order_rows(spark, folder), [S.order_id])


DUPLICATE_ORDER_ID_COUNT_SQL = """
SELECT count(*) - (SELECT count(*) FROM (SELECT DISTINCT order_id FROM order_rows))
  AS duplicate_order_ids FROM order_rows"""


def customer_name_conflict_count(spark: SparkSession, folder: str) -> DataFrame:
    return P.dependency_violation_count(order_rows(spark, folder), S.customer_id,
                                        S.customer_name)


CUSTOMER_NAME_CONFLICT_COUNT_SQL = """
SELECT count(*) AS customer_ids_with_multiple_names FROM (
  SELECT customer_id FROM order_rows WHERE customer_id IS NOT NULL
  GROUP BY customer_id HAVING count(DISTINCT customer_name) > 1)"""


def distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    return P.distinct_counts(order_rows(spark, folder), S.customer_id, S.customer_name)


DISTINCT_COUNTS_SQL = """
SELECT count(*) AS row_count, count(DISTINCT customer_id) AS distinct_customer_ids,
  count(DISTINCT customer_name) AS distinct_customer_names FROM order_rows"""


def _quartiles_sql() -> str:
    parts = []
    for c in S.numeric_columns:
        v = f"CAST({c} AS DOUBLE)" if c == "quantity" else Q.present(c)
        parts.append(f"SELECT '{c}' AS column_name, quantile_cont({v}, 0.25) AS q1, "
                     f"quantile_cont({v}, 0.5) AS median, quantile_cont({v}, 0.75) AS q3 "
                     f"FROM order_rows")
    return " UNION ALL ".join(parts)


def exact_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    return P.quartile_table(order_rows(spark, folder), NUMERIC)


EXACT_QUARTILES_SQL = _quartiles_sql()


def iqr_fences(spark: SparkSession, folder: str) -> DataFrame:
    return P.fences_table(order_rows(spark, folder), NUMERIC, S.iqr_k)


IQR_FENCES_SQL = f"""
SELECT column_name, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper
FROM ({_quartiles_sql()})"""


def outlier_counts(spark: SparkSession, folder: str) -> DataFrame:
    return P.outlier_counts(order_rows(spark, folder), NUMERIC, S.iqr_k)


OUTLIER_COUNTS_SQL = f"""
WITH f AS ({IQR_FENCES_SQL})
""" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {Q.present(c)} < f.lower OR "
    f"{Q.present(c)} > f.upper) AS outliers FROM order_rows, f WHERE f.column_name = '{c}'"
    .replace(Q.present('quantity'), 'quantity') for c in S.numeric_columns)


def total_mismatch_count(spark: SparkSession, folder: str) -> DataFrame:
    return P.mismatch_count(order_rows(spark, folder))


TOTAL_MISMATCH_COUNT_SQL = f"""
SELECT count(*) FILTER (WHERE {Q.mismatch()}) AS total_sales_mismatches FROM order_rows"""


def duplicate_order_id_groups(spark: SparkSession, folder: str) -> DataFrame:
    return P.duplicate_key_groups(order_rows(spark, folder), [S.order_id], BUSINESS)


DUPLICATE_ORDER_ID_GROUPS_SQL = f"""
SELECT order_id, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows FROM (
  SELECT {Q.BUSINESS}, count(*) AS n FROM order_rows GROUP BY {Q.BUSINESS})
GROUP BY order_id HAVING sum(n) > 1"""


def date_validity_counts(spark: SparkSession, folder: str) -> DataFrame:
    return P.date_validity(order_rows(spark, folder), S.order_date, S.date_format)


DATE_VALIDITY_COUNTS_SQL = f"""
SELECT count(*) FILTER (WHERE {Q.parse_date('order_date')} IS NOT NULL) AS valid,
  count(*) FILTER (WHERE order_date IS NOT NULL AND {Q.parse_date('order_date')} IS NULL) AS invalid,
  count(*) FILTER (WHERE order_date IS NULL) AS missing
FROM order_rows"""


def text_hygiene_counts(spark: SparkSession, folder: str) -> DataFrame:
    return P.text_hygiene(order_rows(spark, folder), list(S.text_columns))


TEXT_HYGIENE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} <> {Q.trim(c)}) AS padded, "
    f"count(*) FILTER (WHERE {Q.trim(c)} IN ('nan', 'None', '')) AS placeholder, "
    f"count(*) FILTER (WHERE {Q.trim(c)} NOT IN ('nan', 'None', '') AND "
    f"{Q.trim(c)} <> {Q.title(Q.trim(c))}) AS miscased FROM order_rows"
    for c in S.text_columns)


def outlier_revenue_impact(spark: SparkSession, folder: str) -> DataFrame:
    return P.outlier_impact(order_rows(spark, folder), S.total_sales, S.iqr_k)


OUTLIER_REVENUE_IMPACT_SQL = f"""
WITH t AS (SELECT {Q.present('total_sales')} AS v FROM order_rows),
q AS (SELECT quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3, count(v) AS n,
             sum(v) AS total FROM t),
f AS (SELECT q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi, n, total FROM q)
SELECT 'low' AS side, count(*) FILTER (WHERE v < lo) AS rows,
  count(*) FILTER (WHERE v < lo) / max(n) AS row_share,
  coalesce(sum(v) FILTER (WHERE v < lo), 0) AS revenue,
  coalesce(sum(v) FILTER (WHERE v < lo), 0) / max(total) AS revenue_share FROM t, f
UNION ALL
SELECT 'high', count(*) FILTER (WHERE v > hi), count(*) FILTER (WHERE v > hi) / max(n),
  coalesce(sum(v) FILTER (WHERE v > hi), 0),
  coalesce(sum(v) FILTER (WHERE v > hi), 0) / max(total) FROM t, f"""


def product_category_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    df = order_rows(spark, folder)
    df = df.select(clean_text(S.product, S.sentinels, True).alias(S.product),
                   clean_text(S.category, S.sentinels, True).alias(S.category))
    return P.mapping_cardinality(df, S.product, S.category,
                                 ("products_with_several_categories",
                                  "categories_with_several_products"))


PRODUCT_CATEGORY_CARDINALITY_SQL = f"""
WITH p AS (SELECT DISTINCT {Q.clean('product', True)} AS product,
                           {Q.clean('category', True)} AS category FROM order_rows),
q AS (SELECT * FROM p WHERE product IS NOT NULL AND category IS NOT NULL),
a AS (SELECT count(*) AS x FROM (SELECT product FROM q GROUP BY product HAVING count(*) > 1)),
b AS (SELECT count(*) AS y FROM (SELECT category FROM q GROUP BY category HAVING count(*) > 1))
SELECT x AS products_with_several_categories, y AS categories_with_several_products,
  x = 0 AND y = 0 AS one_to_one FROM a, b"""


def per_file_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts per delivered file.

    A row is repeated when it copies a row with a smaller position anywhere in the table,
    so a file's repeated rows are its rows minus the tuples whose first row it holds. One
    aggregate per tuple finds each tuple's first file (partial aggregation before the
    shuffle, so a tuple repeated on a third of all rows costs no more than another).
    """
    df = order_rows(spark, folder)
    floats = float_columns(df)
    missing = sum((is_missing(c, c in floats).cast("long") for c in BUSINESS), F.lit(0))
    bad_date = F.col(S.order_date).isNotNull() & ~is_valid_date_text(S.order_date, S.date_format)
    per_file = df.groupBy("src_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(missing).alias("missing_cells"),
        F.count_if(bad_date).alias("invalid_dates"),
        F.count_if(total_mismatch(S.quantity, S.unit_price, S.total_sales)).alias("total_mismatches"),
        F.min("loaded_at").alias("loaded_at"))
    firsts = df.groupBy(*BUSINESS).agg(F.min_by("src_file", S.position).alias("src_file")) \
        .groupBy("src_file").agg(F.count(F.lit(1)).alias("_firsts"))
    return per_file.join(firsts, "src_file", "left").select(
        "src_file", "rows", F.col("missing_cells").cast("long"),
        F.col("invalid_dates").cast("long"), F.col("total_mismatches").cast("long"),
        (F.col("rows") - F.coalesce("_firsts", F.lit(0))).cast("long").alias("repeated_rows"),
        "loaded_at")


PER_FILE_QUALITY_SQL = f"""
WITH r AS (SELECT *, row_pos <> min(row_pos) OVER (PARTITION BY {Q.BUSINESS}) AS repeated
           FROM order_rows)
SELECT src_file, count(*) AS rows,
  CAST(sum({' + '.join(f'CAST({_miss_sql(c)} AS BIGINT)' for c in S.business)}) AS BIGINT)
    AS missing_cells,
  count(*) FILTER (WHERE order_date IS NOT NULL AND {Q.parse_date('order_date')} IS NULL)
    AS invalid_dates,
  count(*) FILTER (WHERE {Q.mismatch()}) AS total_mismatches,
  count(*) FILTER (WHERE repeated) AS repeated_rows, min(loaded_at) AS loaded_at
FROM r GROUP BY src_file"""


def late_arriving_rows(spark: SparkSession, folder: str, days: int = 30) -> DataFrame:
    """Rows loaded more than ``days`` days after their (strictly parsed) order date."""
    df = order_rows(spark, folder).select(S.position, S.order_date, "loaded_at")
    d = parse_date(S.order_date, S.date_format)
    late = F.datediff(F.to_date("loaded_at"), d)
    return df.select(S.position, d.alias(S.order_date), "loaded_at",
                     late.alias("days_late")).where(F.col("days_late") > days)


LATE_ARRIVING_ROWS_SQL = f"""
SELECT * FROM (SELECT row_pos, {Q.parse_date('order_date')} AS order_date, loaded_at,
  CAST(CAST(loaded_at AS DATE) - {Q.parse_date('order_date')} AS INTEGER) AS days_late
  FROM order_rows) WHERE days_late > 30"""


def profile_order_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The raw table's full quality profile as (metric, column_name, value) rows."""
    return P.profile(order_rows(spark, folder), S)


def compare_quality_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """The raw profile beside the profile of the analysis-ready table (27 columns)."""
    raw = order_rows(spark, folder)
    # The profile reads the analysis table several times: compute it once.
    enriched = materialize(pipeline.enrich_order_rows(raw), "enriched-rows")
    cleaned = P.profile(enriched, S, data_cols=S.enriched_columns,
                        duplicate_rows=0)
    return P.compare_profiles(P.profile(raw, S), cleaned)


PROFILE_ORDER_ROWS_SQL = f"""
WITH base AS (SELECT count(*) AS n FROM order_rows),
f AS ({IQR_FENCES_SQL})
SELECT 'rows' AS metric, '' AS column_name, CAST(n AS DOUBLE) AS value FROM base
UNION ALL SELECT 'columns', '', 12.0
UNION ALL SELECT 'missing', column_name, CAST(missing AS DOUBLE) FROM ({NULL_COUNTS_SQL})
UNION ALL SELECT 'exact_duplicate_rows', '', CAST(duplicate_rows AS DOUBLE) FROM ({DUPLICATE_ROW_COUNT_SQL})
UNION ALL SELECT 'duplicate_order_ids', '', CAST(duplicate_order_ids AS DOUBLE) FROM ({DUPLICATE_ORDER_ID_COUNT_SQL})
UNION ALL SELECT 'order_date_is_text', '', CASE WHEN count(*) FILTER (WHERE order_date IS NULL) = 0
  THEN 1.0 ELSE 0.0 END FROM order_rows
UNION ALL SELECT 'customer_ids_with_multiple_names', '', CAST(customer_ids_with_multiple_names AS DOUBLE)
  FROM ({CUSTOMER_NAME_CONFLICT_COUNT_SQL})
UNION ALL SELECT 'distinct_customer_ids', '', CAST(distinct_customer_ids AS DOUBLE) FROM ({DISTINCT_COUNTS_SQL})
UNION ALL SELECT 'distinct_customer_names', '', CAST(distinct_customer_names AS DOUBLE) FROM ({DISTINCT_COUNTS_SQL})
UNION ALL SELECT 'outliers', column_name, CAST(outliers AS DOUBLE) FROM ({OUTLIER_COUNTS_SQL})
UNION ALL SELECT 'lower_fence', column_name, lower FROM f
UNION ALL SELECT 'upper_fence', column_name, upper FROM f
UNION ALL SELECT 'total_sales_mismatches', '', CAST(total_sales_mismatches AS DOUBLE)
  FROM ({TOTAL_MISMATCH_COUNT_SQL})"""


def _profile_sql(rel: str, cols: list[str], floats: set[str], text_dates: bool,
                 unique: bool) -> str:
    """The quality profile of relation ``rel`` over ``cols`` as (metric, column_name, value)."""
    def miss(c):
        return f"({c} IS NULL OR isnan({c}))" if c in floats else f"({c} IS NULL)"

    def val(c):
        return Q.present(c) if c in floats else f"CAST({c} AS DOUBLE)"
    numeric = [c for c in S.numeric_columns if c in cols]
    fences = " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, quantile_cont({val(c)}, 0.25) AS q1, "
        f"quantile_cont({val(c)}, 0.75) AS q3 FROM {rel}" for c in numeric)
    parts = [f"SELECT 'rows' AS metric, '' AS column_name, CAST(count(*) AS DOUBLE) AS value FROM {rel}",
             f"SELECT 'columns', '', {float(len(cols))}"]
    parts += [f"SELECT 'missing', '{c}', CAST(count(*) FILTER (WHERE {miss(c)}) AS DOUBLE) FROM {rel} "
              f"HAVING count(*) FILTER (WHERE {miss(c)}) > 0" for c in cols]
    dup = "0.0" if unique else \
        f"(SELECT count(*) FROM {rel}) - (SELECT count(*) FROM (SELECT DISTINCT {', '.join(cols)} FROM {rel}))"
    parts.append(f"SELECT 'exact_duplicate_rows', '', CAST({dup} AS DOUBLE)")
    parts.append(f"SELECT 'duplicate_order_ids', '', CAST((SELECT count(*) FROM {rel}) - "
                 f"(SELECT count(*) FROM (SELECT DISTINCT order_id FROM {rel})) AS DOUBLE)")
    text = (f"CASE WHEN count(*) FILTER (WHERE order_date IS NULL) = 0 THEN 1.0 ELSE 0.0 END "
            f"FROM {rel}" if text_dates else "0.0")
    parts.append(f"SELECT 'order_date_is_text', '', {text}")
    parts.append(f"SELECT 'customer_ids_with_multiple_names', '', CAST(count(*) AS DOUBLE) FROM ("
                 f"SELECT customer_id FROM {rel} WHERE customer_id IS NOT NULL GROUP BY customer_id "
                 f"HAVING count(DISTINCT customer_name) > 1)")
    parts.append(f"SELECT 'distinct_customer_ids', '', CAST(count(DISTINCT customer_id) AS DOUBLE) FROM {rel}")
    parts.append(f"SELECT 'distinct_customer_names', '', CAST(count(DISTINCT customer_name) AS DOUBLE) FROM {rel}")
    for c in numeric:
        lo, hi = "f.q1 - 1.5 * (f.q3 - f.q1)", "f.q3 + 1.5 * (f.q3 - f.q1)"
        parts.append(f"SELECT 'outliers', '{c}', CAST(count(*) FILTER (WHERE {val(c)} < {lo} OR "
                     f"{val(c)} > {hi}) AS DOUBLE) FROM {rel}, ({fences}) f WHERE f.column_name = '{c}'")
        parts.append(f"SELECT 'lower_fence', '{c}', {lo} FROM ({fences}) f WHERE f.column_name = '{c}'")
        parts.append(f"SELECT 'upper_fence', '{c}', {hi} FROM ({fences}) f WHERE f.column_name = '{c}'")
    parts.append(f"SELECT 'total_sales_mismatches', '', CAST(count(*) FILTER (WHERE {Q.mismatch()}) "
                 f"AS DOUBLE) FROM {rel}")
    return " UNION ALL ".join(f"({p})" for p in parts)


COMPARE_QUALITY_PROFILES_SQL = Q.ENRICHED_CTE + f""",
raw_p AS ({_profile_sql('order_rows', BUSINESS, set(_FLOATS), True, False)}),
clean_p AS ({_profile_sql('enriched', list(S.enriched_columns), {'unit_price', 'total_sales'}, False, True)})
SELECT coalesce(r.metric, c.metric) AS metric, coalesce(r.column_name, c.column_name) AS column_name,
  CASE WHEN coalesce(r.metric, c.metric) = 'missing' THEN coalesce(r.value, 0) ELSE r.value END AS raw,
  CASE WHEN coalesce(r.metric, c.metric) = 'missing' THEN coalesce(c.value, 0) ELSE c.value END AS cleaned
FROM raw_p r FULL OUTER JOIN clean_p c ON r.metric = c.metric AND r.column_name = c.column_name"""


def column_dependencies(spark: SparkSession, folder: str) -> DataFrame:
    """How nearly each column of the cleaned table determines each other one."""
    prepared = pipeline.prepare(order_rows(spark, folder))
    return dependencies.column_dependencies(pipeline.with_row_features(prepared.base, prepared, enrich=False), BUSINESS)

"""Jobs that run one cleaning step, or the whole cleaning, over the stored order rows.

Each job takes the session and the folder holding the tables and returns a DataFrame. The
``*_SQL`` constants state the same results in DuckDB SQL over a view ``order_rows``; the
tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecare.functions.dates import calendar_columns, parse_date
from tablecare.functions.numeric import band
from tablecare.functions.text import clean_text
from tablecare.operators import clean as C
from tablecare.operators.keys import (add_surrogate_key, attach_customer_stats,
                                      drop_exact_duplicates as dedup, flag_duplicate_keys)
from tablecare.plans import pipeline
from tablecare.plans import sql_text as Q
from tablecare.session import materialize
from tablecare.sources.tables import order_rows
from tablecare.spec import SALES

S = SALES
O = SALES.out
TEXT = list(S.text_columns)


def drop_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Position of the first (least row_pos) row of each set of copies."""
    return dedup(order_rows(spark, folder), S.business, S.position).select(S.position)


DROP_EXACT_DUPLICATES_SQL = f"""
SELECT min(row_pos) AS row_pos FROM order_rows GROUP BY {Q.BUSINESS}"""


def trim_text(spark: SparkSession, folder: str) -> DataFrame:
    df = order_rows(spark, folder)
    return C.trim_text(df, TEXT).select(S.position, *TEXT)


TRIM_TEXT_SQL = "SELECT row_pos, " + ", ".join(
    f"{Q.trim(c)} AS {c}" for c in S.text_columns) + " FROM order_rows"


def nullify_sentinels(spark: SparkSession, folder: str) -> DataFrame:
    df = order_rows(spark, folder)
    return C.nullify_sentinels(df, TEXT).select(S.position, *TEXT)


NULLIFY_SENTINELS_SQL = "SELECT row_pos, " + ", ".join(
    f"{Q.nullify(Q.trim(c))} AS {c}" for c in S.text_columns) + " FROM order_rows"


def title_case_text(spark: SparkSession, folder: str) -> DataFrame:
    df = order_rows(spark, folder)
    return C.title_case_text(df, TEXT, S.recased_columns).select(S.position, *TEXT)


TITLE_CASE_TEXT_SQL = "SELECT row_pos, " + ", ".join(
    f"{Q.clean(c, c in S.recased_columns)} AS {c}" for c in S.text_columns) + " FROM order_rows"


def parse_order_dates(spark: SparkSession, folder: str) -> DataFrame:
    df = order_rows(spark, folder)
    return C.parse_dates(df, S.order_date, S.date_format).select(S.position, S.order_date)


PARSE_ORDER_DATES_SQL = f"SELECT row_pos, {Q.parse_date('order_date')} AS order_date FROM order_rows"


def flag_duplicate_order_ids(spark: SparkSession, folder: str) -> DataFrame:
    df = order_rows(spark, folder).select(S.position, S.order_id)
    return flag_duplicate_keys(df, [S.order_id], O["duplicate_key_flag"]) \
        .select(S.position, O["duplicate_key_flag"])


FLAG_DUPLICATE_ORDER_IDS_SQL = """
SELECT row_pos, count(*) OVER (PARTITION BY order_id) > 1 AS duplicate_order_id_flag
FROM order_rows"""


def add_row_uid(spark: SparkSession, folder: str) -> DataFrame:
    df = order_rows(spark, folder).select(S.position)
    return add_surrogate_key(df, S.position, O["row_uid"], S.uid_prefix, S.uid_width)


ADD_ROW_UID_SQL = """
SELECT row_pos, printf('ROW%05d', row_number() OVER (ORDER BY row_pos)) AS row_uid
FROM order_rows"""


def impute_median_age(spark: SparkSession, folder: str) -> DataFrame:
    df = order_rows(spark, folder).select(S.position, S.age)
    out, _ = C.impute_median(df, S.age, O["age_missing"])
    return out.select(S.position, S.age, O["age_missing"])


IMPUTE_MEDIAN_AGE_SQL = f"""
WITH a AS (SELECT row_pos, {Q.present('age')} AS age FROM order_rows),
m AS (SELECT median(age) AS med FROM a)
SELECT row_pos, TRY_CAST(trunc(coalesce(age, med)) AS BIGINT) AS age, age IS NULL AS age_was_missing
FROM a CROSS JOIN m"""


def fill_unknown_city(spark: SparkSession, folder: str) -> DataFrame:
    df = order_rows(spark, folder).select(S.position, S.city)
    return C.impute_constant(df, S.city, S.city_fill, O["city_missing"]) \
        .select(S.position, S.city, O["city_missing"])


FILL_UNKNOWN_CITY_SQL = """
SELECT row_pos, coalesce(city, 'Unknown') AS city, city IS NULL AS city_was_missing
FROM order_rows"""


def flag_identity_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    df = order_rows(spark, folder).select(S.position, S.customer_id, S.customer_name, S.order_id)
    return attach_customer_stats(df, S.customer_id, S.customer_name, S.order_id,
                                 O["identity_flag"], None) \
        .select(S.position, O["identity_flag"])


FLAG_IDENTITY_CONFLICTS_SQL = """
SELECT row_pos, CASE WHEN customer_id IS NULL THEN false ELSE coalesce(
  min(customer_name) OVER (PARTITION BY customer_id) <>
  max(customer_name) OVER (PARTITION BY customer_id), false) END AS customer_identity_flag
FROM order_rows"""


def repair_totals(spark: SparkSession, folder: str) -> DataFrame:
    df = order_rows(spark, folder)
    return C.repair_totals(df, S.quantity, S.unit_price, S.total_sales, S.money_scale,
                           S.mismatch_tolerance).select(S.position, S.total_sales)


REPAIR_TOTALS_SQL = f"""
SELECT row_pos, CASE WHEN {Q.mismatch()} THEN {Q.recomputed()} ELSE total_sales END AS total_sales
FROM order_rows"""


def flag_total_outliers(spark: SparkSession, folder: str) -> DataFrame:
    df = order_rows(spark, folder).select(S.position, S.total_sales)
    return C.flag_iqr_outliers(df, S.total_sales, O["outlier_flag"], S.iqr_k) \
        .select(S.position, O["outlier_flag"])


FLAG_TOTAL_OUTLIERS_SQL = f"""
WITH t AS (SELECT row_pos, {Q.present('total_sales')} AS v FROM order_rows),
q AS (SELECT quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3 FROM t)
SELECT row_pos, coalesce(v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1), false)
  AS total_sales_outlier_flag
FROM t CROSS JOIN q"""


def calendar_features(spark: SparkSession, folder: str) -> DataFrame:
    df = order_rows(spark, folder).select(S.position, S.order_date)
    d = parse_date(S.order_date, S.date_format)
    cols = calendar_columns(d, O)
    return df.select(S.position, *[v.alias(k) for k, v in cols.items()])


CALENDAR_FEATURES_SQL = f"""
WITH d AS (SELECT row_pos, {Q.parse_date('order_date')} AS d FROM order_rows)
SELECT row_pos, CAST(year(d) AS INTEGER) AS order_year, CAST(month(d) AS INTEGER) AS order_month,
  monthname(d) AS order_month_name, CAST(quarter(d) AS INTEGER) AS order_quarter,
  dayname(d) AS order_weekday, coalesce(isodow(d) IN (6, 7), false) AS is_weekend
FROM d"""


def age_group_bands(spark: SparkSession, folder: str) -> DataFrame:
    df = order_rows(spark, folder).select(S.position, S.age)
    filled, _ = C.impute_median(df, S.age, "_missing")
    return filled.select(S.position, band(S.age, S.age_bands).alias(O["age_group"]))


AGE_GROUP_BANDS_SQL = f"""
WITH a AS (SELECT row_pos, {Q.present('age')} AS age FROM order_rows),
m AS (SELECT median(age) AS med FROM a),
f AS (SELECT row_pos, TRY_CAST(trunc(coalesce(age, med)) AS BIGINT) AS age FROM a CROSS JOIN m)
SELECT row_pos, {Q.AGE_GROUP} AS age_group FROM f"""


def customer_order_counts(spark: SparkSession, folder: str) -> DataFrame:
    df = order_rows(spark, folder).select(S.position, S.customer_id, S.customer_name, S.order_id)
    return attach_customer_stats(df, S.customer_id, S.customer_name, S.order_id,
                                 None, O["order_count"]) \
        .select(S.position, O["order_count"])


CUSTOMER_ORDER_COUNTS_SQL = """
SELECT row_pos, CASE WHEN customer_id IS NOT NULL THEN
  count(order_id) OVER (PARTITION BY customer_id) END AS customer_order_count
FROM order_rows"""


def flag_high_value_orders(spark: SparkSession, folder: str) -> DataFrame:
    df = order_rows(spark, folder).select(S.position, S.total_sales)
    return C.flag_above_quantile(df, S.total_sales, O["high_value"], S.high_value_quantile) \
        .select(S.position, O["high_value"])


FLAG_HIGH_VALUE_ORDERS_SQL = f"""
WITH t AS (SELECT row_pos, {Q.present('total_sales')} AS v FROM order_rows),
q AS (SELECT quantile_cont(v, 0.75) AS q3 FROM t)
SELECT row_pos, coalesce(v > q3, false) AS high_value_order FROM t CROSS JOIN q"""


def clean_order_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned table: copies removed, text standardized, keys and gaps flagged."""
    return pipeline.clean_order_rows(order_rows(spark, folder))


CLEAN_ORDER_ROWS_SQL = Q.CLEANED_CTE + f"\nSELECT {Q.CLEANED_COLUMNS} FROM cl"


def enrich_order_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The analysis-ready table: the cleaned table plus calendar and customer features."""
    return pipeline.enrich_order_rows(order_rows(spark, folder))


ENRICH_ORDER_ROWS_SQL = Q.ENRICHED_CTE + "\nSELECT * FROM enriched"


def cleaning_audit(spark: SparkSession, folder: str) -> DataFrame:
    return pipeline.cleaning_audit(order_rows(spark, folder))


CLEANING_AUDIT_SQL = Q.CLEANED_CTE + f""", raw AS (SELECT count(*) AS n FROM order_rows),
rep AS (SELECT count(*) FILTER (WHERE {Q.mismatch()}) AS n FROM (
  SELECT quantity, unit_price, total_sales FROM kept))
SELECT 'duplicate_rows_dropped' AS step, (SELECT n FROM raw) - count(*) AS rows_affected,
       CAST(NULL AS VARCHAR) AS fill_value FROM cl
UNION ALL SELECT 'duplicate_order_id_rows', count(*) FILTER (WHERE duplicate_order_id_flag), NULL FROM cl
UNION ALL SELECT 'ages_filled', count(*) FILTER (WHERE age_was_missing),
  (SELECT CAST(CAST(trunc(med) AS BIGINT) AS VARCHAR) FROM st) FROM cl
UNION ALL SELECT 'cities_filled', count(*) FILTER (WHERE city_was_missing), 'Unknown' FROM cl
UNION ALL SELECT 'identity_conflict_rows', count(*) FILTER (WHERE customer_identity_flag), NULL FROM cl
UNION ALL SELECT 'totals_repaired', (SELECT n FROM rep), NULL
UNION ALL SELECT 'total_sales_outliers', count(*) FILTER (WHERE total_sales_outlier_flag), NULL FROM cl"""


def clean_until_stable(spark: SparkSession, folder: str, max_passes: int = 10) -> DataFrame:
    """Repeat the text cleaning pass until no value changes.

    One pass is not idempotent ('NONE' becomes 'None', which the next pass nulls), so
    passes repeat while any value of the table changed; ``passes`` counts, per row, the
    passes that changed one of its five values. Each pass is stored, so the next one does not
    repeat those before it.
    """
    df = order_rows(spark, folder).select(S.position, *TEXT)
    df = df.withColumn("passes", F.lit(0))
    for _ in range(max_passes):
        nxt = {c: clean_text(c, S.sentinels, c in S.recased_columns) for c in TEXT}
        changed = None
        for c in TEXT:
            ch = ~F.col(c).eqNullSafe(nxt[c])
            changed = ch if changed is None else changed | ch
        stepped = df.select(S.position, *[nxt[c].alias(c) for c in TEXT],
                            (F.col("passes") + changed.cast("int")).alias("passes"),
                            changed.alias("_changed"))
        stepped, seen = materialize(stepped, "cleaning-pass", observe=[F.bool_or("_changed").alias("changed")])
        df = stepped.drop("_changed")
        if not seen["changed"]:
            return df
    raise RuntimeError(f"text cleaning did not settle within {max_passes} passes")


def _stable_sql() -> str:
    one = {c: Q.clean(c, c in S.recased_columns) for c in S.text_columns}
    p1 = ", ".join(f"{one[c]} AS {c}" for c in S.text_columns)
    p2 = ", ".join(f"{one[c]} AS {c}" for c in S.text_columns)
    ch = lambda a, b: " OR ".join(f"{a}.{c} IS DISTINCT FROM {b}.{c}" for c in S.text_columns)
    return f"""
WITH p0 AS (SELECT row_pos, {', '.join(S.text_columns)} FROM order_rows),
p1 AS (SELECT row_pos, {p1} FROM p0),
p2 AS (SELECT row_pos, {p2} FROM p1)
SELECT p0.row_pos, {', '.join('p2.' + c for c in S.text_columns)},
  CAST(({ch('p0', 'p1')}) AS INTEGER) + CAST(({ch('p1', 'p2')}) AS INTEGER) AS passes
FROM p0 JOIN p1 USING (row_pos) JOIN p2 USING (row_pos)"""


# Two passes reach the fixed point: after one pass every value is trimmed and title-cased,
# and only a text that became 'None' can still change (to NULL) in the second.
CLEAN_UNTIL_STABLE_SQL = _stable_sql()

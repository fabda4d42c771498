"""DuckDB SQL text that states what the cleaning steps compute, used to test the Spark plans.

The functions build expression text; the constants in the job modules compose them.
"""

from __future__ import annotations

# Unicode White_Space plus U+001C-U+001F, as an RE2 character class.
WHITE = (r"[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
         r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")
CASED = r"\p{Lu}\p{Ll}\p{Lt}"
BUSINESS = ("order_id, order_date, customer_id, customer_name, age, gender, city, product, "
            "category, quantity, unit_price, total_sales")


def trim(x: str) -> str:
    return f"regexp_replace({x}, '^{WHITE}+|{WHITE}+$', '', 'g')"


def nullify(x: str) -> str:
    return f"CASE WHEN {x} IN ('nan', 'None', '') THEN NULL ELSE {x} END"


def title(x: str) -> str:
    return (f"array_to_string(list_transform(regexp_extract_all({x}, '[{CASED}]+|[^{CASED}]+'), "
            f"lambda r: CASE WHEN regexp_matches(r, '^[{CASED}]') THEN upper(r[1]) || lower(r[2:]) "
            f"ELSE r END), '')")


def clean(x: str, recase: bool) -> str:
    n = nullify(trim(x))
    return title(n) if recase else n


def parse_date(x: str) -> str:
    return (f"CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
            f"THEN CAST(try_strptime({x}, '%Y-%m-%d') AS DATE) END")


def present(x: str) -> str:
    return f"CASE WHEN isnan({x}) THEN NULL ELSE {x} END"


def recomputed(q: str = "quantity", p: str = "unit_price") -> str:
    return f"round_even(CAST({q} AS DOUBLE) * {present(p)} * 100, 0) / 100"


def mismatch(q: str = "quantity", p: str = "unit_price", t: str = "total_sales") -> str:
    return f"coalesce(abs({recomputed(q, p)} - {present(t)}) > 0.01, false)"


AGE_GROUP = ("CASE WHEN age > 17 AND age <= 25 THEN '18-25' WHEN age > 25 AND age <= 35 "
             "THEN '26-35' WHEN age > 35 AND age <= 45 THEN '36-45' WHEN age > 45 AND "
             "age <= 55 THEN '46-55' WHEN age > 55 AND age <= 65 THEN '56-65' END")

# Kept rows, cleaned row by row (before keys and statistics).
_ROW_CLEANED = f"""
kept AS (
  SELECT min(row_pos) AS row_pos, {BUSINESS} FROM order_rows GROUP BY {BUSINESS}
), rc AS (
  SELECT row_pos, order_id, {parse_date('order_date')} AS order_date, customer_id,
         {clean('customer_name', False)} AS customer_name,
         {present('age')} AS age_raw,
         {clean('gender', True)} AS gender, {clean('city', True)} AS city_c,
         {clean('product', True)} AS product, {clean('category', True)} AS category,
         quantity, unit_price,
         CASE WHEN {mismatch()} THEN {recomputed()} ELSE total_sales END AS total_sales
  FROM kept
), st AS (
  SELECT median(age_raw) AS med,
         quantile_cont({present('total_sales')}, 0.25) AS q1,
         quantile_cont({present('total_sales')}, 0.75) AS q3
  FROM rc
), cl AS (
  SELECT rc.row_pos, order_id, order_date, customer_id, customer_name,
         TRY_CAST(trunc(coalesce(age_raw, st.med)) AS BIGINT) AS age, gender,
         coalesce(city_c, 'Unknown') AS city, product, category, quantity, unit_price,
         total_sales,
         count(*) OVER (PARTITION BY order_id) > 1 AS duplicate_order_id_flag,
         printf('ROW%05d', row_number() OVER (ORDER BY rc.row_pos)) AS row_uid,
         age_raw IS NULL AS age_was_missing, city_c IS NULL AS city_was_missing,
         CASE WHEN customer_id IS NULL THEN false ELSE coalesce(
           min(customer_name) OVER (PARTITION BY customer_id) <>
           max(customer_name) OVER (PARTITION BY customer_id), false) END
           AS customer_identity_flag,
         coalesce({present('total_sales')} < st.q1 - 1.5 * (st.q3 - st.q1)
                  OR {present('total_sales')} > st.q3 + 1.5 * (st.q3 - st.q1), false)
           AS total_sales_outlier_flag,
         CASE WHEN customer_id IS NOT NULL THEN
           count(order_id) OVER (PARTITION BY customer_id) END AS customer_order_count,
         coalesce({present('total_sales')} > st.q3, false) AS high_value_order
  FROM rc CROSS JOIN st
)"""

CLEANED_CTE = "WITH " + _ROW_CLEANED
CLEANED_COLUMNS = ("row_pos, order_id, order_date, customer_id, customer_name, age, gender, "
                   "city, product, category, quantity, unit_price, total_sales, "
                   "duplicate_order_id_flag, row_uid, age_was_missing, city_was_missing, "
                   "customer_identity_flag, total_sales_outlier_flag")

ENRICHED_CTE = CLEANED_CTE + f""", enriched AS (
  SELECT {CLEANED_COLUMNS},
         CAST(year(order_date) AS INTEGER) AS order_year,
         CAST(month(order_date) AS INTEGER) AS order_month,
         monthname(order_date) AS order_month_name,
         CAST(quarter(order_date) AS INTEGER) AS order_quarter,
         dayname(order_date) AS order_weekday,
         coalesce(isodow(order_date) IN (6, 7), false) AS is_weekend,
         {AGE_GROUP} AS age_group,
         customer_order_count, high_value_order
  FROM cl
)"""

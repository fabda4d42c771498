"""Business reports over the analysis-ready order table.

Every report is a grouped aggregate over the kept, cleaned rows: partial aggregation runs
before the shuffle, so a hot group such as the walk-in customer costs no more than any other.
Each starts from the least it needs: cleaned rows with their dates, rows with the flags that
follow from table statistics, or (only where per-key flags count) the whole enriched table. The
``*_SQL`` constants state each report in DuckDB SQL for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecare.functions.dates import calendar_columns
from tablecare.functions.numeric import present
from tablecare.plans import pipeline
from tablecare.plans import sql_text as Q
from tablecare.session import materialize
from tablecare.sources.tables import order_rows
from tablecare.spec import SALES

S = SALES
O = SALES.out


def enriched(spark: SparkSession, folder: str) -> DataFrame:
    return pipeline.enrich_order_rows(order_rows(spark, folder))


def dated(spark: SparkSession, folder: str) -> DataFrame:
    """Kept, cleaned rows with their calendar columns; no statistics, keys or flags."""
    rows = pipeline.cleaned_rows(order_rows(spark, folder))
    return rows.withColumns(calendar_columns(F.col(S.order_date), O))


def featured(spark: SparkSession, folder: str) -> DataFrame:
    """Kept rows with all features but keys and per-key flags."""
    return pipeline.featured_rows(order_rows(spark, folder))


def revenue(col: str = S.total_sales):
    """Sum of present totals; 0 when there are none."""
    return F.coalesce(F.sum(present(col)), F.lit(0.0))


def revenue_by_city(spark: SparkSession, folder: str) -> DataFrame:
    return revenue_by_city_of(dated(spark, folder))


def revenue_by_city_of(df: DataFrame) -> DataFrame:
    """The report over an analysis-ready table (for example a published one)."""
    return df.groupBy(S.city).agg(
        F.count(F.lit(1)).alias("order_rows"), revenue().alias("revenue"),
        F.try_divide(F.sum(present(S.total_sales)), F.count(present(S.total_sales)))
        .alias("avg_order_value"))


REVENUE_BY_CITY_SQL = Q.ENRICHED_CTE + """
SELECT city, count(*) AS order_rows, coalesce(sum(total_sales), 0) AS revenue,
  sum(total_sales) / count(total_sales) AS avg_order_value FROM enriched GROUP BY city"""


def monthly_revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_revenue_by_category_of(dated(spark, folder))


def monthly_revenue_by_category_of(df: DataFrame) -> DataFrame:
    """The report over an analysis-ready table (for example a published one)."""
    df = df.where(F.col(S.order_date).isNotNull())
    return df.groupBy(O["year"], O["month"], S.category).agg(
        F.count(F.lit(1)).alias("order_rows"),
        F.coalesce(F.sum(S.quantity), F.lit(0)).cast("long").alias("units"),
        revenue().alias("revenue"))


MONTHLY_REVENUE_BY_CATEGORY_SQL = Q.ENRICHED_CTE + """
SELECT order_year, order_month, category, count(*) AS order_rows,
  CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units, coalesce(sum(total_sales), 0) AS revenue
FROM enriched WHERE order_date IS NOT NULL GROUP BY order_year, order_month, category"""


def quarterly_revenue_review(spark: SparkSession, folder: str) -> DataFrame:
    return quarterly_revenue_review_of(featured(spark, folder))


def quarterly_revenue_review_of(df: DataFrame) -> DataFrame:
    """The report over an analysis-ready table (for example a published one)."""
    df = df.where(F.col(S.order_date).isNotNull())
    return df.groupBy(O["year"], O["quarter"]).agg(
        F.count(F.lit(1)).alias("order_rows"), revenue().alias("revenue"),
        F.count_distinct(S.customer_id).alias("customers"),
        F.count_if(O["high_value"]).cast("long").alias("high_value_rows"),
        F.count_if(O["outlier_flag"]).cast("long").alias("outlier_rows"))


QUARTERLY_REVENUE_REVIEW_SQL = Q.ENRICHED_CTE + """
SELECT order_year, order_quarter, count(*) AS order_rows, coalesce(sum(total_sales), 0) AS revenue,
  count(DISTINCT customer_id) AS customers,
  count(*) FILTER (WHERE high_value_order) AS high_value_rows,
  count(*) FILTER (WHERE total_sales_outlier_flag) AS outlier_rows
FROM enriched WHERE order_date IS NOT NULL GROUP BY order_year, order_quarter"""


def weekday_weekend_demand(spark: SparkSession, folder: str) -> DataFrame:
    return weekday_weekend_demand_of(dated(spark, folder))


def weekday_weekend_demand_of(df: DataFrame) -> DataFrame:
    """The report over an analysis-ready table (for example a published one)."""
    df = df.where(F.col(S.order_date).isNotNull())
    return df.groupBy(O["weekday"], O["weekend"]).agg(
        F.count(F.lit(1)).alias("order_rows"),
        F.coalesce(F.sum(S.quantity), F.lit(0)).cast("long").alias("units"),
        revenue().alias("revenue"),
        F.try_divide(F.sum(S.quantity).cast("double"), F.count(S.quantity)).alias("avg_units"))


WEEKDAY_WEEKEND_DEMAND_SQL = Q.ENRICHED_CTE + """
SELECT order_weekday, is_weekend, count(*) AS order_rows,
  CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units, coalesce(sum(total_sales), 0) AS revenue,
  sum(quantity) / count(quantity) AS avg_units
FROM enriched WHERE order_date IS NOT NULL GROUP BY order_weekday, is_weekend"""


def age_gender_segments(spark: SparkSession, folder: str) -> DataFrame:
    return age_gender_segments_of(featured(spark, folder))


def age_gender_segments_of(df: DataFrame) -> DataFrame:
    """The report over an analysis-ready table (for example a published one)."""
    return df.groupBy(O["age_group"], S.gender).agg(
        F.count_distinct(S.customer_id).alias("customers"),
        F.count(F.lit(1)).alias("order_rows"), revenue().alias("revenue"),
        F.count_if(O["age_missing"]).cast("long").alias("imputed_age_rows"))


AGE_GENDER_SEGMENTS_SQL = Q.ENRICHED_CTE + """
SELECT age_group, gender, count(DISTINCT customer_id) AS customers, count(*) AS order_rows,
  coalesce(sum(total_sales), 0) AS revenue, count(*) FILTER (WHERE age_was_missing) AS imputed_age_rows
FROM enriched GROUP BY age_group, gender"""


def customer_summary(spark: SparkSession, folder: str) -> DataFrame:
    return customer_summary_of(dated(spark, folder))


def customer_summary_of(df: DataFrame) -> DataFrame:
    """The report over an analysis-ready table (for example a published one)."""
    df = df.where(F.col(S.customer_id).isNotNull())
    return df.groupBy(S.customer_id).agg(
        F.count(F.lit(1)).alias("order_rows"),
        F.count(S.order_id).alias("order_count"),
        revenue().alias("revenue"),
        F.min(S.order_date).alias("first_order"), F.max(S.order_date).alias("last_order"),
        (F.count(S.order_id) > 1).alias("is_repeat"),
        F.coalesce(F.min(S.customer_name) != F.max(S.customer_name), F.lit(False))
        .alias("identity_conflict"))


CUSTOMER_SUMMARY_SQL = Q.ENRICHED_CTE + """
SELECT customer_id, count(*) AS order_rows, count(order_id) AS order_count,
  coalesce(sum(total_sales), 0) AS revenue, min(order_date) AS first_order,
  max(order_date) AS last_order, count(order_id) > 1 AS is_repeat,
  bool_or(customer_identity_flag) AS identity_conflict
FROM enriched WHERE customer_id IS NOT NULL GROUP BY customer_id"""


def high_value_share_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return high_value_share_by_category_of(featured(spark, folder))


def high_value_share_by_category_of(df: DataFrame) -> DataFrame:
    """The report over an analysis-ready table (for example a published one)."""
    out = F.col(O["outlier_flag"])
    return df.groupBy(S.category).agg(
        F.count(F.lit(1)).alias("order_rows"),
        F.count_if(O["high_value"]).cast("long").alias("high_value_rows"),
        (F.count_if(O["high_value"]) / F.count(F.lit(1))).alias("high_value_share"),
        F.count_if(out).cast("long").alias("outlier_rows"),
        F.coalesce(F.sum(F.when(out, present(S.total_sales))), F.lit(0.0)).alias("outlier_revenue"))


HIGH_VALUE_SHARE_BY_CATEGORY_SQL = Q.ENRICHED_CTE + """
SELECT category, count(*) AS order_rows, count(*) FILTER (WHERE high_value_order) AS high_value_rows,
  count(*) FILTER (WHERE high_value_order) / count(*) AS high_value_share,
  count(*) FILTER (WHERE total_sales_outlier_flag) AS outlier_rows,
  coalesce(sum(total_sales) FILTER (WHERE total_sales_outlier_flag), 0) AS outlier_revenue
FROM enriched GROUP BY category"""


def _top(df: DataFrame, order, n: int) -> DataFrame:
    """The first ``n`` rows in ``order`` with their rank 1..n.

    The limit is a distributed top-k (each task keeps its best ``n``); the rank window
    then runs over at most ``n`` rows.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_customers_by_revenue(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    return top_customers_by_revenue_of(dated(spark, folder), n=n)


def top_customers_by_revenue_of(df: DataFrame, n: int = 10) -> DataFrame:
    """The report over an analysis-ready table (for example a published one)."""
    df = df.where(F.col(S.customer_id).isNotNull())
    per = df.groupBy(S.customer_id).agg(revenue().alias("revenue"),
                                        F.count(F.lit(1)).alias("order_rows"))
    return _top(per, [F.desc("revenue"), F.asc(S.customer_id)], n) \
        .select("rank", S.customer_id, "revenue", "order_rows")


TOP_CUSTOMERS_BY_REVENUE_SQL = Q.ENRICHED_CTE + """
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, customer_id) AS INTEGER) AS rank,
  customer_id, revenue, order_rows FROM (
  SELECT customer_id, coalesce(sum(total_sales), 0) AS revenue, count(*) AS order_rows
  FROM enriched WHERE customer_id IS NOT NULL GROUP BY customer_id)
ORDER BY revenue DESC, customer_id LIMIT 10"""


def top_products_by_units(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    return top_products_by_units_of(dated(spark, folder), n=n)


def top_products_by_units_of(df: DataFrame, n: int = 10) -> DataFrame:
    """The report over an analysis-ready table (for example a published one)."""
    df = df.where(F.col(S.product).isNotNull())
    per = df.groupBy(S.product).agg(F.coalesce(F.sum(S.quantity), F.lit(0)).cast("long")
                                    .alias("units"), revenue().alias("revenue"))
    return _top(per, [F.desc("units"), F.asc(S.product)], n) \
        .select("rank", S.product, "units", "revenue")


TOP_PRODUCTS_BY_UNITS_SQL = Q.ENRICHED_CTE + """
SELECT CAST(row_number() OVER (ORDER BY units DESC, product) AS INTEGER) AS rank,
  product, units, revenue FROM (
  SELECT product, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
    coalesce(sum(total_sales), 0) AS revenue
  FROM enriched WHERE product IS NOT NULL GROUP BY product)
ORDER BY units DESC, product LIMIT 10"""


def year_over_year_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return year_over_year_revenue_of(dated(spark, folder))


def year_over_year_revenue_of(df: DataFrame) -> DataFrame:
    """The report over an analysis-ready table (for example a published one)."""
    df = df.where(F.col(S.order_date).isNotNull())
    per = df.groupBy(O["year"]).agg(revenue().alias("revenue"))
    # Each year's revenue is sent to its own year and to the next one.
    year, rev, none = F.col(O["year"]), F.col("revenue"), F.lit(None).cast("double")
    sent = per.select(F.inline(F.array(
        F.struct(year.alias(O["year"]), rev.alias("revenue"), none.alias("prev_revenue")),
        F.struct((year + 1).alias(O["year"]), none.alias("revenue"), rev.alias("prev_revenue")))))
    j = sent.groupBy(O["year"]).agg(F.max("revenue").alias("revenue"),
                                    F.max("prev_revenue").alias("prev_revenue")) \
        .where(F.col("revenue").isNotNull())
    growth = F.when(F.col("prev_revenue") != 0, F.col("revenue") / F.col("prev_revenue") - 1)
    return j.select(O["year"], "revenue", "prev_revenue", growth.alias("growth"))


YEAR_OVER_YEAR_REVENUE_SQL = Q.ENRICHED_CTE + """, y AS (
  SELECT order_year, coalesce(sum(total_sales), 0) AS revenue FROM enriched
  WHERE order_date IS NOT NULL GROUP BY order_year)
SELECT a.order_year, a.revenue, b.revenue AS prev_revenue,
  CASE WHEN b.revenue <> 0 THEN a.revenue / b.revenue - 1 END AS growth
FROM y a LEFT JOIN y b ON b.order_year = a.order_year - 1"""


def revenue_excluding_flagged(spark: SparkSession, folder: str) -> DataFrame:
    return revenue_excluding_flagged_of(enriched(spark, folder))


def revenue_excluding_flagged_of(df: DataFrame) -> DataFrame:
    """The report over an analysis-ready table (for example a published one)."""
    t = present(S.total_sales)

    def rev(cond):
        return F.coalesce(F.sum(F.when(cond, t)), F.lit(0.0))
    return df.agg(
        revenue().alias("revenue_all"),
        rev(~F.col(O["outlier_flag"])).alias("revenue_no_outliers"),
        rev(~F.col(O["identity_flag"])).alias("revenue_no_identity_conflicts"),
        rev(~F.col(O["duplicate_key_flag"])).alias("revenue_no_duplicate_ids"),
        rev(~F.col(O["age_missing"]) & ~F.col(O["city_missing"])).alias("revenue_no_imputed"))


REVENUE_EXCLUDING_FLAGGED_SQL = Q.ENRICHED_CTE + """
SELECT coalesce(sum(total_sales), 0) AS revenue_all,
  coalesce(sum(total_sales) FILTER (WHERE NOT total_sales_outlier_flag), 0) AS revenue_no_outliers,
  coalesce(sum(total_sales) FILTER (WHERE NOT customer_identity_flag), 0) AS revenue_no_identity_conflicts,
  coalesce(sum(total_sales) FILTER (WHERE NOT duplicate_order_id_flag), 0) AS revenue_no_duplicate_ids,
  coalesce(sum(total_sales) FILTER (WHERE NOT age_was_missing AND NOT city_was_missing), 0)
    AS revenue_no_imputed
FROM enriched"""


def review_sample_flagged_rows(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    """Up to ``n`` rows per quality flag, for manual review: the earliest rows by position.

    Each flag's sample is a distributed top-k over the flagged rows, so no task gathers a
    flag's whole set of rows.
    """
    df = pipeline.clean_order_rows(order_rows(spark, folder)) \
        .select(S.position, O["row_uid"], *S.flags)
    # Stored once, so the joins behind the flags are not planned again for every flag.
    df = materialize(df.where(F.greatest(*[F.col(f) for f in S.flags])), "flagged-rows")
    parts = [df.where(F.col(f)).orderBy(S.position).limit(n)
             .select(F.lit(f).alias("flag"), S.position, O["row_uid"]) for f in S.flags]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def daily_revenue_by_city(spark: SparkSession, folder: str) -> DataFrame:
    return daily_revenue_by_city_of(dated(spark, folder))


def daily_revenue_by_city_of(df: DataFrame) -> DataFrame:
    """Rows and revenue per order date and cleaned city; rows without a date are left out."""
    return df.where(F.col(S.order_date).isNotNull()).groupBy(S.order_date, S.city).agg(
        F.count(F.lit(1)).alias("order_rows"), revenue().alias("revenue"))


DAILY_REVENUE_BY_CITY_SQL = Q.ENRICHED_CTE + """
SELECT order_date, city, count(*) AS order_rows, coalesce(sum(total_sales), 0) AS revenue
FROM enriched WHERE order_date IS NOT NULL GROUP BY order_date, city"""


def repeat_purchase_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    return repeat_purchase_cohorts_of(dated(spark, folder))


def repeat_purchase_cohorts_of(df: DataFrame) -> DataFrame:
    """Customers that return, and their revenue, per month after their first order's month.

    Rows are first reduced to one per customer and month, so the window that finds a
    customer's first month holds at most one row for each month.
    """
    df = df.where(F.col(S.customer_id).isNotNull() & F.col(S.order_date).isNotNull())
    month = F.trunc(S.order_date, "month")
    per = df.groupBy(S.customer_id, month.alias("_month")).agg(revenue().alias("_revenue"))
    first = F.min("_month").over(Window.partitionBy(S.customer_id))
    per = per.withColumn("cohort_month", first)
    since = (F.year("_month") - F.year("cohort_month")) * 12 + F.month("_month") - F.month("cohort_month")
    out = per.groupBy("cohort_month", since.cast("int").alias("months_since")).agg(
        F.count(F.lit(1)).alias("customers"), F.sum("_revenue").alias("revenue"))
    # Every customer of a cohort has a row in its first month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))) \
        .over(Window.partitionBy("cohort_month"))
    return out.withColumn("cohort_size", size).select(
        "cohort_month", "months_since", "cohort_size", "customers",
        (F.col("customers") / F.col("cohort_size")).alias("retention"), "revenue")


REPEAT_PURCHASE_COHORTS_SQL = Q.ENRICHED_CTE + """, r AS (
  SELECT customer_id, date_trunc('month', order_date) AS m, total_sales,
    date_trunc('month', min(order_date) OVER (PARTITION BY customer_id)) AS c
  FROM enriched WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
n AS (SELECT c, count(DISTINCT customer_id) AS size FROM r GROUP BY c)
SELECT CAST(r.c AS DATE) AS cohort_month, CAST(datediff('month', r.c, m) AS INTEGER) AS months_since,
  any_value(size) AS cohort_size, count(DISTINCT customer_id) AS customers,
  count(DISTINCT customer_id) / any_value(size) AS retention, coalesce(sum(total_sales), 0) AS revenue
FROM r JOIN n ON n.c = r.c GROUP BY r.c, m"""


def seasonal_demand_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return seasonal_demand_by_category_of(dated(spark, folder))


def seasonal_demand_by_category_of(df: DataFrame) -> DataFrame:
    """Per category and calendar month: the month's units against an average month of the same
    year, as the mean over all years in which the category sold anything (1: average)."""
    df = df.where(F.col(S.order_date).isNotNull() & F.col(S.category).isNotNull()
                  & F.col(S.quantity).isNotNull())
    units = [F.sum(F.when(F.col(O["month"]) == m, F.col(S.quantity)).otherwise(0)).alias(f"_m{m}")
             for m in range(1, 13)]
    years = df.groupBy(S.category, O["year"]).agg(F.sum(S.quantity).alias("_units"), *units) \
        .where(F.col("_units") > 0)
    per = years.groupBy(S.category).agg(
        F.count(F.lit(1)).alias("years"),
        F.array(*[F.struct(F.lit(m).alias(O["month"]),
                           F.avg(F.col(f"_m{m}") * 12 / F.col("_units")).alias("seasonal_index"))
                  for m in range(1, 13)]).alias("_months"))
    return per.select(S.category, "years", F.inline("_months")) \
        .select(S.category, O["month"], "seasonal_index", "years")


SEASONAL_DEMAND_BY_CATEGORY_SQL = Q.ENRICHED_CTE + """, e AS (
  SELECT * FROM enriched WHERE order_date IS NOT NULL AND category IS NOT NULL AND quantity IS NOT NULL),
y AS (SELECT category, order_year, sum(quantity) AS u FROM e GROUP BY ALL HAVING sum(quantity) > 0),
m AS (SELECT category, order_year, order_month, sum(quantity) AS u FROM e GROUP BY ALL)
SELECT y.category, CAST(k AS INTEGER) AS order_month, avg(coalesce(m.u, 0) * 12 / y.u) AS seasonal_index,
  count(*) AS years
FROM y CROSS JOIN range(1, 13) AS g(k)
LEFT JOIN m ON m.category = y.category AND m.order_year = y.order_year AND m.order_month = k
GROUP BY y.category, k"""


DIMENSIONS = {"by_period": (O["year"], O["quarter"]), "by_category": (S.category,), "by_city": (S.city,)}


def revenue_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and revenue by quarter, category and city, with every subtotal and the grand total.

    The rows are first added up per combination of all three, so only those sums are repeated for the
    subtotals. A missing value is a group of its own: the ``by_`` columns tell it from a subtotal.
    """
    columns = [c for names in DIMENSIONS.values() for c in names]
    cells = dated(spark, folder).groupBy(*columns).agg(
        F.count(F.lit(1)).alias("order_rows"), F.sum(present(S.total_sales)).alias("revenue"))
    subsets = [[]]
    for names in DIMENSIONS.values():
        subsets += [[*subset, *names] for subset in subsets]
    flags = [(F.grouping(names[0]) == 0).alias(flag) for flag, names in DIMENSIONS.items()]
    sums = cells.groupingSets([[F.col(c) for c in subset] for subset in subsets], *columns).agg(
        *flags, F.sum("order_rows").alias("order_rows"), F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"))
    return sums.select(*DIMENSIONS, *columns, "order_rows", "revenue")


WEEKS_BEFORE = 4


def daily_alerts(rows: DataFrame, days: int = 7 * WEEKS_BEFORE, least: float = 0.01) -> DataFrame:
    """Days on which a category's revenue lies outside the quartile fences of the ``days`` days before.

    ``rows`` has category, order date and total. Days without sales count with a revenue of 0, from the
    first to the last date of all categories. What is ordered in time is one row per category and day.
    """
    sales = materialize(rows.groupBy(S.category, S.order_date).agg(revenue().alias("revenue")), "daily-revenue")
    first, last = sales.agg(F.min(S.order_date), F.max(S.order_date)).first()
    calendar = F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date")))
    every_day = sales.select(S.category).distinct().withColumn(S.order_date, calendar)
    daily = every_day.join(sales, [S.category, S.order_date], "left").withColumn(
        "revenue", F.coalesce("revenue", F.lit(0.0)))
    before = Window.partitionBy(S.category).orderBy(S.order_date).rowsBetween(-days, -1)
    daily = daily.withColumn("past", F.array_sort(F.collect_list("revenue").over(before))).where(F.size("past") == days)

    def quantile(p: float):
        at = p * (days - 1)
        low, high = (F.get("past", F.lit(i)) for i in (int(at), min(int(at) + 1, days - 1)))
        return low + (high - low) * (at - int(at))

    q1, q3 = quantile(0.25), quantile(0.75)
    fenced = daily.withColumns({"lower_fence": q1 - S.iqr_k * (q3 - q1), "upper_fence": q3 + S.iqr_k * (q3 - q1)})
    kind = F.when(F.col("revenue") < F.col("lower_fence") - least, "low").when(
        F.col("revenue") > F.col("upper_fence") + least, "high")
    return fenced.select(S.category, S.order_date, "revenue", "lower_fence", "upper_fence", kind.alias("kind")) \
        .where("kind is not null")


def rolling_revenue_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Days on which a category sold unusually much or little against its previous four weeks."""
    rows = pipeline.cleaned_rows(order_rows(spark, folder)).dropna(subset=[S.category, S.order_date])
    return daily_alerts(rows.select(S.category, S.order_date, S.total_sales))

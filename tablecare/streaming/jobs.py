"""Structured Streaming jobs over order rows as their files arrive.

State lives in the query's checkpoint, so a stopped job restarts from its last committed
micro-batch. Aggregating streams run in update mode and append each micro-batch's changed
groups, tagged with the batch id, to an append-only sink folder; the current result is
the latest row per group. A micro-batch replayed after a stop writes the same rows under
the same batch id, so reading the latest row per group never counts a row twice. Appending
streams (:func:`incremental_clean`, :func:`identity_alerts`) use Spark's exactly-once file sink.
Functions ending in ``_of`` run a stream to its end and return the result.
"""

from __future__ import annotations

import os

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from tablecare.functions.dates import calendar_columns, parse_date
from tablecare.functions.numeric import float_columns, is_missing, present, repaired_total, \
    total_mismatch
from tablecare.functions.text import clean_text
from tablecare.session import new_run_folder, ship_package
from tablecare.sources.tables import ORDER_ROWS, table_path
from tablecare.spec import SALES, SalesSpec

S = SALES
BATCH = "_batch"
ALERT_GROUPS = 1024


def order_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None,
                 schema=None) -> DataFrame:
    """Order rows arriving as Parquet files in the folder ``source``.

    A ``source`` that is a single local file is streamed as the only matching file of
    its folder.
    """
    schema = schema or spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    local = source[len("file:"):] if source.startswith("file:") else source
    if "://" not in local and os.path.isfile(local):
        reader = reader.option("pathGlobFilter", os.path.basename(local))
        source = os.path.dirname(local)
    return reader.parquet(source)


def run_update_stream(aggregated: DataFrame, sink: str, checkpoint: str,
                      once: bool = True) -> StreamingQuery:
    """Start an update-mode aggregation whose changed groups are appended to ``sink``."""
    def append(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn(BATCH, F.lit(batch_id)).write.mode("append").parquet(sink)

    writer = (aggregated.writeStream.outputMode("update").foreachBatch(append)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if once else writer
    return writer.start()


def run_append_stream(rows: DataFrame, sink: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Start a stream whose rows are appended to ``sink``, each exactly once."""
    writer = (rows.writeStream.outputMode("append").format("parquet")
              .option("path", sink).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if once else writer
    return writer.start()


def latest_per_key(spark: SparkSession, sink: str, keys: list[str]) -> DataFrame:
    """Current result of an update stream: each group's row from its latest batch."""
    rows = spark.read.parquet(sink)
    w = Window.partitionBy(*keys).orderBy(F.desc(BATCH))
    return rows.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn", BATCH)


def daily_revenue(stream: DataFrame, spec: SalesSpec = SALES) -> DataFrame:
    """Rows and repaired revenue per parsed order date; late rows land on their own date."""
    s = spec
    d = parse_date(s.order_date, s.date_format)
    t = repaired_total(s.quantity, s.unit_price, s.total_sales, s.money_scale,
                       s.mismatch_tolerance)
    return (stream.select(d.alias(s.order_date), present(t).alias("_t"))
            .where(F.col(s.order_date).isNotNull())
            .groupBy(s.order_date)
            .agg(F.count(F.lit(1)).alias("order_rows"), F.sum("_t").alias("revenue")))


def daily_revenue_watermarked(stream: DataFrame, lateness_days: int = 30,
                              spec: SalesSpec = SALES) -> DataFrame:
    """As :func:`daily_revenue`, per load day, without the rows that were loaded more than
    ``lateness_days`` after their order date.

    The watermark follows the load time, so a mistyped future order date drops no other row,
    and load days ``lateness_days`` behind leave the state. :func:`sum_load_days` adds the
    load days up.
    """
    s = spec
    d = parse_date(s.order_date, s.date_format)
    t = repaired_total(s.quantity, s.unit_price, s.total_sales, s.money_scale,
                       s.mismatch_tolerance)
    rows = (stream.withColumn("loaded_at", F.col("loaded_at").cast("timestamp"))
            .withWatermark("loaded_at", f"{lateness_days} days")
            .select("loaded_at", d.alias(s.order_date), present(t).alias("_t"))
            .where(F.datediff("loaded_at", s.order_date) <= lateness_days))
    return (rows.groupBy(F.window("loaded_at", "1 day"), s.order_date)
            .agg(F.count(F.lit(1)).alias("order_rows"), F.sum("_t").alias("revenue"))
            .select(F.col("window.start").alias("load_day"), s.order_date, "order_rows", "revenue"))


def sum_load_days(rows: DataFrame, spec: SalesSpec = SALES) -> DataFrame:
    """Rows and revenue per order date over all load days."""
    return rows.groupBy(spec.order_date).agg(
        F.sum("order_rows").alias("order_rows"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"))


def quality_by_load_day(stream: DataFrame, late_days: int = 30,
                        spec: SalesSpec = SALES) -> DataFrame:
    """Running quality counts per calendar day of ``loaded_at``."""
    s = spec
    floats = float_columns(stream)
    missing = sum((is_missing(c, c in floats).cast("long") for c in s.business), F.lit(0))
    d = parse_date(s.order_date, s.date_format)
    day = F.to_date("loaded_at")
    bad_date = F.col(s.order_date).isNotNull() & d.isNull()
    late = F.coalesce(F.datediff(day, d) > late_days, F.lit(False))
    mismatch = total_mismatch(s.quantity, s.unit_price, s.total_sales, s.money_scale,
                              s.mismatch_tolerance)
    return (stream.select(day.alias("load_day"), missing.alias("_m"), bad_date.alias("_bad"),
                          mismatch.alias("_mis"), late.alias("_late"))
            .groupBy("load_day")
            .agg(F.count(F.lit(1)).alias("rows"), F.sum("_m").alias("missing_cells"),
                 F.count_if("_bad").alias("invalid_dates"),
                 F.count_if("_mis").alias("total_mismatches"),
                 F.count_if("_late").alias("late_rows")))


def first_arrivals(stream: DataFrame, spec: SalesSpec = SALES) -> DataFrame:
    """Per set of copies (equal in every business column), the least position seen, and whether
    the set arrived with this micro-batch.

    The time of a micro-batch is the same for all its rows, also when it is replayed, so a set is
    new exactly when the first and the last of its times agree.
    """
    return (stream.withColumn("_now", F.current_timestamp()).groupBy(*spec.business)
            .agg(F.min(spec.position).alias(spec.position),
                 (F.min("_now") == F.max("_now")).alias("_new")))


def run_first_arrivals(stream: DataFrame, sink: str, checkpoint: str, once: bool = True,
                       spec: SalesSpec = SALES) -> StreamingQuery:
    """Append the position of each set of copies to ``sink`` once, when its first row arrives.

    Each micro-batch fills a folder of its own; one that is replayed after a stop adds only the rows
    that its first attempt has not left there.
    """
    def append(batch: DataFrame, batch_id: int) -> None:
        folder = os.path.join(sink, f"{BATCH}={batch_id}")
        rows, written = batch.where("_new").select(spec.position), stored(batch.sparkSession, folder)
        if written is not None:
            rows = rows.join(written, spec.position, "left_anti")
        rows.write.mode("append").parquet(folder)

    writer = (first_arrivals(stream, spec).writeStream.outputMode("update").foreachBatch(append)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if once else writer
    return writer.start()


def stored(spark: SparkSession, folder: str) -> DataFrame | None:
    """The Parquet rows of a folder, or None if it doesn't exist or has no file yet."""
    try:
        return spark.read.parquet(folder)
    except AnalysisException:
        return None


def earliest_names(rows: DataFrame, spec: SalesSpec = SALES) -> DataFrame:
    """Of the rows of each customer in one Arrow batch, the first and the first with another name.

    No other row of the batch can start or raise an alert, so a customer with very many rows sends
    two per batch to the task that holds its state.
    """
    order = ["loaded_at", spec.position]

    def work(batches):
        for batch in batches:
            batch = batch.sort_values(order).drop_duplicates([spec.customer_id, spec.customer_name])
            yield batch[batch.groupby(spec.customer_id).cumcount() < 2]

    return rows.mapInPandas(work, rows.schema)


def identity_alerts(stream: DataFrame, spec: SalesSpec = SALES) -> DataFrame:
    """One alert per customer, when the first row with a name other than the customer's first one
    arrives. Rows count in the order of ``loaded_at`` and position.

    Names are trimmed and placeholders count as missing; rows without customer or name are left out.
    The state holds each customer's first name until its alert is out, so no alert is repeated after a
    restart. Customers share ``ALERT_GROUPS`` groups of state, each handled at once: a call per customer
    would cost far more than the comparison. A row that arrives in a later micro-batch than its load time calls for is
    compared as it comes; an alert that is out is never taken back.
    """
    s, order = spec, ["loaded_at", spec.position]
    ship_package(stream.sparkSession)
    named = stream.select(s.customer_id, clean_text(s.customer_name, s.sentinels, False).alias(s.customer_name),
                          s.position, "loaded_at").dropna(subset=[s.customer_id, s.customer_name])
    time = dict(named.dtypes)["loaded_at"]

    def alert(key, batches, state):
        known = dict(state.get[0]) if state.exists else {}  # first names, None once the alert is out
        rows = pd.concat(batches).sort_values(order)
        firsts = rows.drop_duplicates(s.customer_id)
        known = dict(zip(firsts[s.customer_id], firsts[s.customer_name])) | known
        rows["first_name"] = [known[c] for c in rows[s.customer_id]]
        others = rows[rows["first_name"].notna() & (rows["first_name"] != rows[s.customer_name])]
        others = others.drop_duplicates(s.customer_id)
        state.update((known | dict.fromkeys(others[s.customer_id]),))
        if len(others):
            yield others.rename(columns={s.customer_name: "new_name"})[
                [s.customer_id, "first_name", "new_name", s.position, "loaded_at"]]

    group = F.pmod(F.xxhash64(s.customer_id), F.lit(ALERT_GROUPS))
    return earliest_names(named, s).withColumn("_group", group).groupBy("_group").applyInPandasWithState(
        alert, f"{s.customer_id} string, first_name string, new_name string, {s.position} bigint, loaded_at {time}",
        "first_names map<string, string>", "append", GroupStateTimeout.NoTimeout)


def row_cleaned_stream(stream: DataFrame, spec: SalesSpec = SALES) -> DataFrame:
    """The row-local cleaning steps, which need no table-wide statistic: text, dates,
    city fill, total repair and calendar features. Age gaps are flagged, not filled."""
    s, o = spec, spec.out
    text = {c: clean_text(c, s.sentinels, c in s.recased_columns) for c in s.text_columns}
    out = stream.withColumns(text)
    d = parse_date(s.order_date, s.date_format)
    out = out.withColumns({
        o["age_missing"]: present(s.age).isNull(),
        o["city_missing"]: F.col(s.city).isNull(),
        s.city: F.coalesce(F.col(s.city), F.lit(s.city_fill)),
        s.total_sales: repaired_total(s.quantity, s.unit_price, s.total_sales, s.money_scale,
                                      s.mismatch_tolerance),
        s.order_date: d,
    })
    return out.withColumns(calendar_columns(F.col(s.order_date), o))


def incremental_clean(stream: DataFrame, sink: str, checkpoint: str, once: bool = True,
                      spec: SalesSpec = SALES) -> StreamingQuery:
    """Append each new file's rows, row-cleaned, to ``sink``; earlier rows are not read again.

    Copies of rows already appended (equal in every business column) are dropped with
    streaming state, which survives a restart. When copies arrive in the same micro-batch,
    the one kept is the first the deduplication meets, not necessarily the least position
    (the batch job keeps the least). Statistics over the whole table (median fill,
    quartile flags, per-key flags) belong to the batch job over the appended table.
    """
    deduped = stream.dropDuplicates(list(spec.business))
    cleaned = row_cleaned_stream(deduped, spec).drop(*[c for c in spec.lineage
                                                        if c != "loaded_at"])
    return run_append_stream(cleaned, sink, checkpoint, once)


def _run_to_end(name: str, aggregated: DataFrame, keys: list[str]) -> DataFrame:
    run = new_run_folder(aggregated.sparkSession, name)
    sink = os.path.join(run, "sink")
    run_update_stream(aggregated, sink, os.path.join(run, "checkpoint")).awaitTermination()
    return latest_per_key(aggregated.sparkSession, sink, keys)


def daily_revenue_of(stream: DataFrame) -> DataFrame:
    """Daily revenue after a stream of order rows has run to its end."""
    out = _run_to_end("daily-revenue", daily_revenue(stream), [S.order_date])
    return out.select(S.order_date, "order_rows", F.coalesce("revenue", F.lit(0.0)).alias("revenue"))


def daily_revenue_watermarked_of(stream: DataFrame, lateness_days: int = 30) -> DataFrame:
    """As :func:`daily_revenue_of`, without rows that were loaded too long after their order date."""
    return sum_load_days(_run_to_end("daily-revenue-watermarked",
                                     daily_revenue_watermarked(stream, lateness_days),
                                     ["load_day", S.order_date]))


def quality_by_load_day_of(stream: DataFrame) -> DataFrame:
    """Quality counts per load day after a stream of order rows has run to its end."""
    out = _run_to_end("quality-by-load-day", quality_by_load_day(stream), ["load_day"])
    return out.select("load_day", "rows", F.col("missing_cells").cast("long"),
                      F.col("invalid_dates").cast("long"),
                      F.col("total_mismatches").cast("long"), F.col("late_rows").cast("long"))


def first_arrivals_of(stream: DataFrame) -> DataFrame:
    """Positions of the first arrival of each set of copies, after the whole stream."""
    run = new_run_folder(stream.sparkSession, "first-arrivals")
    sink = os.path.join(run, "sink")
    run_first_arrivals(stream, sink, os.path.join(run, "checkpoint")).awaitTermination()
    return stream.sparkSession.read.parquet(sink).select(S.position)


def identity_alerts_of(stream: DataFrame) -> DataFrame:
    """All alerts that a stream of order rows has raised when it ends."""
    run = new_run_folder(stream.sparkSession, "identity-alerts")
    sink = os.path.join(run, "sink")
    run_append_stream(identity_alerts(stream), sink, os.path.join(run, "checkpoint")).awaitTermination()
    return stream.sparkSession.read.parquet(sink)


def incremental_clean_of(stream: DataFrame) -> DataFrame:
    """The appended, row-cleaned table after a stream of order rows has run to its end."""
    run = new_run_folder(stream.sparkSession, "incremental-clean")
    sink = os.path.join(run, "table")
    incremental_clean(stream, sink, os.path.join(run, "checkpoint")).awaitTermination()
    return stream.sparkSession.read.parquet(sink)


def stored_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The stored order rows of a folder as a stream."""
    return order_stream(spark, table_path(folder, ORDER_ROWS))


def stream_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return daily_revenue_of(stored_rows(spark, folder))


def stream_quality_by_load_day(spark: SparkSession, folder: str) -> DataFrame:
    return quality_by_load_day_of(stored_rows(spark, folder))


def stream_drop_resent_rows(spark: SparkSession, folder: str) -> DataFrame:
    return first_arrivals_of(stored_rows(spark, folder))


def stream_identity_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return identity_alerts_of(stored_rows(spark, folder))


def _sql():
    from tablecare.plans import sql_text as Q
    daily = f"""
SELECT {Q.parse_date('order_date')} AS order_date, count(*) AS order_rows,
  coalesce(sum({Q.present(f"CASE WHEN {Q.mismatch()} THEN {Q.recomputed()} ELSE total_sales END")}), 0)
    AS revenue
FROM order_rows WHERE {Q.parse_date('order_date')} IS NOT NULL GROUP BY 1"""
    miss = " + ".join(
        f"CAST(({c} IS NULL{' OR isnan(' + c + ')' if c in ('age', 'unit_price', 'total_sales') else ''}) AS BIGINT)"
        for c in S.business)
    quality = f"""
SELECT CAST(loaded_at AS DATE) AS load_day, count(*) AS rows, CAST(sum({miss}) AS BIGINT) AS missing_cells,
  count(*) FILTER (WHERE order_date IS NOT NULL AND {Q.parse_date('order_date')} IS NULL) AS invalid_dates,
  count(*) FILTER (WHERE {Q.mismatch()}) AS total_mismatches,
  count(*) FILTER (WHERE CAST(loaded_at AS DATE) - {Q.parse_date('order_date')} > 30) AS late_rows
FROM order_rows GROUP BY 1"""
    resent = f"SELECT min(row_pos) AS row_pos FROM order_rows GROUP BY {Q.BUSINESS}"
    alerts = f"""
WITH named AS (SELECT * FROM (SELECT customer_id, {Q.clean('customer_name', False)} AS name, row_pos, loaded_at
    FROM order_rows) WHERE customer_id IS NOT NULL AND name IS NOT NULL
), firsts AS (SELECT customer_id, arg_min(name, (loaded_at, row_pos)) AS first_name FROM named GROUP BY 1)
SELECT customer_id, first_name, arg_min(name, (loaded_at, row_pos)) AS new_name,
  arg_min(row_pos, (loaded_at, row_pos)) AS row_pos, min(loaded_at) AS loaded_at
FROM named JOIN firsts USING (customer_id) WHERE name <> first_name GROUP BY 1, 2"""
    return daily, quality, resent, alerts


(STREAM_DAILY_REVENUE_SQL, STREAM_QUALITY_BY_LOAD_DAY_SQL, STREAM_DROP_RESENT_ROWS_SQL,
 STREAM_IDENTITY_ALERTS_SQL) = _sql()

"""Readers for the order tables and master data, stored as Parquet in one folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

ORDER_ROWS = "order_rows"
CUSTOMER_REGISTER = "customer_register"
PRODUCT_CATALOG = "product_catalog"
WORKBOOK_FILES = "workbook_files"
PARTNER_WORKBOOKS = "partner_workbooks"


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table stored as ``<folder>/<name>.parquet``; columns are pruned and filters pushed
    into the scan by Spark when the plan uses fewer of them."""
    return spark.read.parquet(table_path(folder, name))


def order_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, ORDER_ROWS)


def customer_register(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, CUSTOMER_REGISTER)


def product_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, PRODUCT_CATALOG)


def workbook_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, WORKBOOK_FILES)


def partner_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, PARTNER_WORKBOOKS)

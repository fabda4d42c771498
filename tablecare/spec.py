"""Column names and constants of the sales-worksheet cleaning job.

Every operator takes column names as parameters; :data:`SALES` bundles the names and
constants that the sales pipeline uses, so the same operators can clean other tables.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Texts that mean "no value" once a text cell has been trimmed (case-sensitive).
SENTINEL_TEXTS = ("nan", "None", "")

# Texts a spreadsheet reader treats as a missing cell, besides the empty string.
MISSING_CELL_TEXTS = (
    "", "NA", "N/A", "n/a", "#N/A", "#N/A N/A", "#NA", "<NA>", "NULL", "null", "None",
    "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# Right-closed age bands: (lower bound exclusive, upper bound inclusive, label).
AGE_BANDS = (
    (17, 25, "18-25"),
    (25, 35, "26-35"),
    (35, 45, "36-45"),
    (45, 55, "46-55"),
    (55, 65, "56-65"),
)


@dataclass(frozen=True)
class SalesSpec:
    """Names and parameters of one order table.

    ``business`` lists the data columns in table order. ``position`` is a unique, non-null
    long giving source order; it is not a data column and is left out of duplicate tests,
    profiles and column counts.
    """

    position: str = "row_pos"
    order_id: str = "order_id"
    order_date: str = "order_date"
    customer_id: str = "customer_id"
    customer_name: str = "customer_name"
    age: str = "age"
    gender: str = "gender"
    city: str = "city"
    product: str = "product"
    category: str = "category"
    quantity: str = "quantity"
    unit_price: str = "unit_price"
    total_sales: str = "total_sales"
    lineage: tuple[str, ...] = ("src_file", "src_row", "loaded_at")
    # Text columns that are trimmed and sentinel-nulled; all but customer_name are re-cased.
    text_columns: tuple[str, ...] = ("customer_name", "city", "product", "category", "gender")
    recased_columns: tuple[str, ...] = ("city", "product", "category", "gender")
    numeric_columns: tuple[str, ...] = ("age", "quantity", "unit_price", "total_sales")
    date_format: str = "yyyy-M-d"
    city_fill: str = "Unknown"
    iqr_k: float = 1.5
    mismatch_tolerance: float = 0.01
    money_scale: int = 2
    high_value_quantile: float = 0.75
    uid_prefix: str = "ROW"
    uid_width: int = 5
    age_bands: tuple = AGE_BANDS
    sentinels: tuple[str, ...] = SENTINEL_TEXTS
    # Output column names added by cleaning and enrichment.
    out: dict = field(default_factory=lambda: dict(
        duplicate_key_flag="duplicate_order_id_flag",
        row_uid="row_uid",
        age_missing="age_was_missing",
        city_missing="city_was_missing",
        identity_flag="customer_identity_flag",
        outlier_flag="total_sales_outlier_flag",
        year="order_year",
        month="order_month",
        month_name="order_month_name",
        quarter="order_quarter",
        weekday="order_weekday",
        weekend="is_weekend",
        age_group="age_group",
        order_count="customer_order_count",
        high_value="high_value_order",
    ))

    @property
    def business(self) -> tuple[str, ...]:
        return (self.order_id, self.order_date, self.customer_id, self.customer_name,
                self.age, self.gender, self.city, self.product, self.category,
                self.quantity, self.unit_price, self.total_sales)

    @property
    def flags(self) -> tuple[str, ...]:
        o = self.out
        return (o["duplicate_key_flag"], o["age_missing"], o["city_missing"],
                o["identity_flag"], o["outlier_flag"])

    @property
    def cleaned_columns(self) -> tuple[str, ...]:
        """The 18 data columns of a cleaned table, in order."""
        o = self.out
        return self.business + (o["duplicate_key_flag"], o["row_uid"], o["age_missing"],
                                o["city_missing"], o["identity_flag"], o["outlier_flag"])

    @property
    def enriched_columns(self) -> tuple[str, ...]:
        """The 27 data columns of an enriched table, in order."""
        o = self.out
        return self.cleaned_columns + (o["year"], o["month"], o["month_name"], o["quarter"],
                                       o["weekday"], o["weekend"], o["age_group"],
                                       o["order_count"], o["high_value"])


SALES = SalesSpec()

"""Table specifications for the retail staging layer.

Each staging table is described as data: its source file prefix, its columns in
file order, and for every column the staging type and, for text, the length
limit.  The loader, the validators and the CSV writer all work from these specs,
so any CSV table can be staged by adding a spec.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Kinds of staging column.
LONG = "long"
DECIMAL = "decimal"
DATE = "date"
TEXT = "text"

# Null tokens of the staging CSV format: these exact field values load as NULL.
NULL_TOKENS = ("", "null", "NULL")

# Date pattern of the staging CSV format.
DATE_PATTERN = "yyyy-MM-dd"

# Load outcome statuses written to the ledger and the load log.
LOADED = "LOADED"
LOAD_FAILED = "LOAD_FAILED"

# Lineage columns every staging table ends with.
LINEAGE_COLUMNS = ("stg_file_name", "stg_row_number", "stg_load_ts")


@dataclass(frozen=True)
class Column:
    """One staging column: name, kind and kind argument.

    ``arg`` is the precision for decimals (scale is always 2) and the length
    limit in characters for text (``None`` means no limit).
    """

    name: str
    kind: str
    arg: int | None = None

    @property
    def spark_type(self) -> T.DataType:
        if self.kind == LONG:
            return T.LongType()
        if self.kind == DECIMAL:
            return T.DecimalType(self.arg, 2)
        if self.kind == DATE:
            return T.DateType()
        return T.StringType()


@dataclass(frozen=True)
class TableSpec:
    """A staging table loaded from staged CSV files whose name starts with ``prefix``."""

    name: str
    columns: tuple[Column, ...] = field(default_factory=tuple)

    @property
    def table(self) -> str:
        """Staging table name, e.g. ``stg_orders``."""
        return f"stg_{self.name}"

    @property
    def ledger_name(self) -> str:
        """Table name as the copy history records it, e.g. ``STG_ORDERS``."""
        return self.table.upper()

    @property
    def prefix(self) -> str:
        """File name prefix the load reads, e.g. ``orders.csv``."""
        return f"{self.name}.csv"

    @property
    def file_name(self) -> str:
        return self.prefix

    @property
    def key(self) -> str:
        """Business key: the first column."""
        return self.columns[0].name

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    def source_schema(self) -> T.StructType:
        """All-text schema of the staged records, in file order."""
        return T.StructType([T.StructField(c.name, T.StringType(), True) for c in self.columns])

    def typed_schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.spark_type, True) for c in self.columns])

    def record_schema(self) -> T.StructType:
        """Schema of the staged records: file version, physical line number, then every field as text."""
        return T.StructType(
            [T.StructField("file_id", T.LongType(), True), T.StructField("line_no", T.LongType(), True)]
            + [T.StructField(c.name, T.StringType(), True) for c in self.columns]
        )

    def staging_schema(self) -> T.StructType:
        """Schema of the staging table: typed source columns, then lineage."""
        return T.StructType(
            list(self.typed_schema().fields)
            + [
                T.StructField("stg_file_name", T.StringType(), True),
                T.StructField("stg_row_number", T.LongType(), True),
                T.StructField("stg_load_ts", T.TimestampNTZType(), True),
            ]
        )


def _t(name: str, limit: int | None = None) -> Column:
    return Column(name, TEXT, limit)


def _l(name: str) -> Column:
    return Column(name, LONG)


def _d(name: str, precision: int) -> Column:
    return Column(name, DECIMAL, precision)


def _date(name: str) -> Column:
    return Column(name, DATE)


REGIONS = TableSpec("regions", (_l("region_id"), _t("region_name", 100), _t("region_code", 10)))
CATEGORIES = TableSpec(
    "categories", (_l("category_id"), _t("category_name", 100), _t("category_description", 1000))
)
SUPPLIERS = TableSpec(
    "suppliers",
    (_l("supplier_id"), _t("supplier_name", 200), _t("contact_email", 200), _t("phone", 50)),
)
PRODUCTS = TableSpec(
    "products",
    (
        _l("product_id"),
        _t("product_name", 200),
        _l("category_id"),
        _l("supplier_id"),
        _d("price", 12),
        _d("cost", 12),
        _l("stock_quantity"),
        _date("created_date"),
    ),
)
CUSTOMERS = TableSpec(
    "customers",
    (
        _l("customer_id"),
        _t("first_name", 100),
        _t("last_name", 100),
        _t("email", 200),
        _t("phone", 50),
        _date("birth_date"),
        _t("gender", 1),
        _t("city", 150),
        _t("state", 2),
        _l("region_id"),
        _date("registration_date"),
        _t("customer_segment", 50),
    ),
)
ORDERS = TableSpec(
    "orders",
    (
        _l("order_id"),
        _l("customer_id"),
        _date("order_date"),
        _t("status", 50),
        _t("channel", 50),
        _d("total_amount", 14),
        _d("shipping_cost", 10),
    ),
)
ORDER_ITEMS = TableSpec(
    "order_items",
    (
        _l("item_id"),
        _l("order_id"),
        _l("product_id"),
        _l("quantity"),
        _d("unit_price", 12),
        _d("total_price", 14),
    ),
)

# The seven staging tables in load order.
TABLES: tuple[TableSpec, ...] = (
    REGIONS,
    CATEGORIES,
    SUPPLIERS,
    PRODUCTS,
    CUSTOMERS,
    ORDERS,
    ORDER_ITEMS,
)

BY_NAME: dict[str, TableSpec] = {s.name: s for s in TABLES}


def spec_for(name: str) -> TableSpec:
    """Look up a spec by short name (``orders``), table (``stg_orders``) or ledger name."""
    key = name.lower()
    if key.startswith("stg_"):
        key = key[4:]
    return BY_NAME[key]


LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType(), True),
        T.StructField("stage_location", T.StringType(), True),
        T.StructField("file_name", T.StringType(), True),
        T.StructField("checksum", T.StringType(), True),
        T.StructField("file_size", T.LongType(), True),
        T.StructField("file_modified", T.TimestampNTZType(), True),
        T.StructField("run_start_ts", T.TimestampNTZType(), True),
        T.StructField("load_time", T.TimestampNTZType(), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("row_count", T.LongType(), True),
        T.StructField("row_parsed", T.LongType(), True),
        T.StructField("first_error_message", T.StringType(), True),
    ]
)

LOAD_LOG_SCHEMA = T.StructType(
    [
        T.StructField("log_id", T.LongType(), True),
        T.StructField("table_name", T.StringType(), True),
        T.StructField("stage_path", T.StringType(), True),
        T.StructField("rows_loaded", T.LongType(), True),
        T.StructField("rows_parsed", T.LongType(), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("error_message", T.StringType(), True),
        T.StructField("load_start_ts", T.TimestampNTZType(), True),
        T.StructField("load_end_ts", T.TimestampNTZType(), True),
    ]
)

LOAD_RUN_SCHEMA = T.StructType(
    [
        T.StructField("run_ts", T.TimestampNTZType(), True),
        T.StructField("arrived", T.LongType(), True),
        T.StructField("files_tried", T.LongType(), True),
        T.StructField("files_loaded", T.LongType(), True),
        T.StructField("rows_loaded", T.LongType(), True),
        T.StructField("failed_table", T.StringType(), True),
    ]
)

STAGE_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType(), True),
        T.StructField("file_name", T.StringType(), True),
        T.StructField("file_size", T.LongType(), True),
        T.StructField("modified_ts", T.TimestampNTZType(), True),
        T.StructField("checksum", T.StringType(), True),
    ]
)


@dataclass(frozen=True)
class CsvFormat:
    """The staging CSV dialect: one header line, comma, optional double quotes, UTF-8."""

    sep: str = ","
    quote: str = '"'
    escape: str = '"'
    encoding: str = "UTF-8"
    header: bool = True
    multi_line: bool = True
    null_tokens: tuple[str, ...] = NULL_TOKENS
    date_pattern: str = DATE_PATTERN

    def reader_options(self) -> dict[str, str]:
        return {
            "header": str(self.header).lower(),
            "sep": self.sep,
            "quote": self.quote,
            "escape": self.escape,
            "encoding": self.encoding,
            "multiLine": str(self.multi_line).lower(),
            "mode": "PERMISSIVE",
            "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false",
            "enforceSchema": "true",
        }


STAGING_FORMAT = CsvFormat()

"""Declarative definitions of the five feeds and their business rules, used by the readers and operators."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql.types import StringType, StructField, StructType, TimestampType

# Every raw row records its source file and that file's arrival time.
INGESTION_METADATA_COLUMNS = ("source_file", "arrived_at")
# Columns that the load adds to feed rows when building the reject and dimension tables.
_RESERVED_COLUMNS = (
    *INGESTION_METADATA_COLUMNS,
    *("batch", "reject_reason", "rejected_timestamp", "processed_timestamp"),
    *("record_hash", "effective_start_date", "effective_end_date", "current_flag"),
    *("merge_action", "least_hash", "greatest_hash", "_rank", "_key_hash", "_replaces"),
)


def quoted(name: str) -> str:
    """Quote a column name as a Spark identifier. Source column names may contain dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


@dataclass(frozen=True)
class Feed:
    """Schema and row validation rules for a feed.

    Attributes:
        columns: The CSV columns in their default order, business key first.
        nullable: Columns that may be null. A null in any other column quarantines the row.
        optional: Nullable columns that may be omitted from a file's header.
        tolerated: Columns where a null quarantines the row but does not prevent it from being loaded.
        types: Target type of each column to parse: ``int``, ``double`` or ``date``.
        positive, non_negative: Range checks on parsed numbers.
    """

    name: str
    columns: tuple[str, ...]
    reject_reason: str
    nullable: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()
    tolerated: tuple[str, ...] = ()
    types: Mapping[str, str] = field(default_factory=dict)
    positive: tuple[str, ...] = ()
    non_negative: tuple[str, ...] = ()

    @property
    def key(self) -> str:
        return self.columns[0]

    @property
    def required(self) -> list[str]:
        """Columns where a null quarantines the row."""
        return [name for name in self.columns if name not in self.nullable]

    @property
    def essential(self) -> list[str]:
        """Columns where a null prevents the row from being loaded."""
        return [name for name in self.required if name not in self.tolerated]

    @property
    def header_columns(self) -> list[str]:
        """Columns that must appear in a file's header for the file to be read."""
        return [name for name in self.columns if name not in self.optional]

    @property
    def raw_schema(self) -> StructType:
        string_fields = [
            StructField(name, StringType()) for name in (*self.columns, "source_file")
        ]
        return StructType([*string_fields, StructField("arrived_at", TimestampType())])

    def with_columns(self, *names: str) -> "Feed":
        """Return a copy with extra optional string columns, which propagate to the reject and dimension tables.

        Names that match an existing or reserved column (case-insensitively) are ignored.
        """
        used_names = {name.lower() for name in (*self.columns, *_RESERVED_COLUMNS)}
        names_by_lowercase = {
            name.lower(): name for name in sorted(names, reverse=True)
        }
        names = tuple(
            sorted(
                name
                for lowercase, name in names_by_lowercase.items()
                if lowercase not in used_names
            )
        )
        return replace(
            self,
            columns=self.columns + names,
            nullable=self.nullable + names,
            optional=self.optional + names,
        )


CUSTOMERS = Feed(
    name="customers",
    columns=("customer_id", "customer_name", "email", "city", "state", "gender"),
    reject_reason="Missing required customer fields",
    nullable=("city", "state", "gender"),
    optional=("gender",),
)
PRODUCTS = Feed(
    name="products",
    columns=("product_id", "product_name", "category", "price", "brand"),
    reject_reason="Missing required product fields",
    nullable=("brand",),
    optional=("brand",),
    types={"price": "double"},
    positive=("price",),
)
ORDERS = Feed(
    name="orders",
    columns=("order_id", "customer_id", "product_id", "quantity", "order_date"),
    reject_reason="Missing required order fields",
    tolerated=("order_date",),
    types={"quantity": "int", "order_date": "date"},
    positive=("quantity",),
)
PAYMENTS = Feed(
    name="payments",
    columns=("payment_id", "order_id", "payment_status", "payment_mode"),
    reject_reason="Missing required payment fields",
)
INVENTORY = Feed(
    name="inventory",
    columns=(
        "inventory_id",
        "product_id",
        "warehouse_id",
        "stock_quantity",
        "reorder_level",
        "last_updated",
    ),
    reject_reason="Missing required inventory fields",
    tolerated=("last_updated",),
    types={"stock_quantity": "int", "reorder_level": "int", "last_updated": "date"},
    non_negative=("stock_quantity", "reorder_level"),
)

FEEDS = (CUSTOMERS, PRODUCTS, ORDERS, PAYMENTS, INVENTORY)
FEEDS_BY_NAME = {feed.name: feed for feed in FEEDS}

# Payment statuses recognized by the reports and models. The feed may contain other values.
PAID = "SUCCESS"
DECLINED = "FAILED"
REFUNDED = "REFUNDED"

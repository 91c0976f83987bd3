"""Data schemas and the definitions of the three metrics."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def struct_of(**column_types: str) -> StructType:
    """Build a schema of nullable columns without requiring an active SparkSession."""
    schema = StructType()
    for name, type_name in column_types.items():
        schema.add(name, type_name)
    return schema


ORDER_SCHEMA = struct_of(
    order_id="string",
    user_id="string",
    item_id="string",
    category="string",
    quantity="long",
    unit_price="long",
    event_time="string",
)
ORDER_FIELDS = tuple(ORDER_SCHEMA.names)
REQUIRED_FIELDS = ("item_id", "category", "quantity", "unit_price", "event_time")
NUMBER_FIELDS = ("quantity", "unit_price")

ORDER_EVENT_SCHEMA = StructType(
    ORDER_SCHEMA.fields + struct_of(arrival_ts="timestamp").fields
)
MESSAGE_SCHEMA = struct_of(
    topic_partition="long", topic_offset="long", arrival_ts="timestamp", value="string"
)

COUNTER_KEY = ("metric", "day", "dim")
COUNTER_SCHEMA = struct_of(
    metric="string",
    day="date",
    dim="string",
    value="long",
    expires_at="timestamp",
    batch_id="long",
    written_at="timestamp",
)

# Service defaults: menu categories, top-N item limit, counter TTL, and flush and refresh intervals.
MENU_CATEGORIES = ("meal", "snack", "drink")
TOP_ITEMS = 5
COUNTER_TTL = timedelta(seconds=7200)
FLUSH_INTERVAL = timedelta(seconds=60)
REFRESH_INTERVAL = timedelta(seconds=5)


@dataclass(frozen=True, eq=False)
class Metric:
    """Definition of a served metric. `name` is also the name of the value column in its batch view."""

    name: str
    view: str
    columns: StructType
    route: str
    counter_prefix: str

    @property
    def dimension(self) -> str:
        """The dimension column that the metric is grouped by."""
        return self.columns.names[1]

    @property
    def key(self) -> list[str]:
        """The key columns that identify a row of the view."""
        return self.columns.names[:2]

    @property
    def measures(self) -> list[str]:
        """All measure columns in the view, including those that are not served."""
        return self.columns.names[2:]

    @property
    def schema(self) -> StructType:
        """The view's columns followed by the version columns `updated_at` and `run_id`."""
        return StructType(
            self.columns.fields
            + struct_of(updated_at="timestamp", run_id="long").fields
        )


# Public identifiers for each metric: its view table, request route and key-value prefix.
REVENUE = Metric(
    name="revenue",
    view="batch_revenue_by_category",
    columns=struct_of(day="date", category="string", revenue="double", orders="long"),
    route="/metrics/revenue-by-category",
    counter_prefix="speed:revenue:category",
)
QUANTITY = Metric(
    name="quantity",
    view="batch_top_items",
    columns=struct_of(day="date", item_id="string", quantity="long"),
    route="/metrics/top-items",
    counter_prefix="speed:quantity:item",
)
ORDERS = Metric(
    name="orders",
    view="batch_orders_per_hour",
    columns=struct_of(day="date", hour="integer", orders="long"),
    route="/metrics/orders-per-hour",
    counter_prefix="speed:orders:hour",
)
METRICS = (REVENUE, QUANTITY, ORDERS)

Views = Mapping[Metric, DataFrame]

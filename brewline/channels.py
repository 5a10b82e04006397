"""Schemas and decoding settings for the shop and web sales channels."""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from brewline.operators.decode import decode_messages, schema_with_cents
from brewline.operators.enrich import cap_event_time, enrich_web_orders
from brewline.schemas import (
    ENRICHED_WEB_ORDER_SCHEMA,
    SHOP_ORDER_SCHEMA,
    WEB_ORDER_SCHEMA,
)


@dataclass(frozen=True)
class Channel:
    wire_schema: StructType
    table_schema: StructType
    product: str
    quantity: str
    enrich: Callable[[DataFrame], DataFrame] | None = None
    keep_cents: bool = False
    # Cap each order's event time at its arrival time; see ``cap_event_time``.
    cap_clock: bool = False

    def decode(self, messages: DataFrame, **options) -> DataFrame:
        """Decode messages with ``decode_messages`` and add the channel's derived columns."""
        decoded_df = decode_messages(
            messages, self.wire_schema, keep_cents=self.keep_cents, **options
        )
        if self.cap_clock:
            decoded_df = cap_event_time(decoded_df)
        return self.enrich(decoded_df) if self.enrich else decoded_df


# Shop orders are stored without enrichment, partitioned by the producer-supplied received date.
SHOP = Channel(SHOP_ORDER_SCHEMA, SHOP_ORDER_SCHEMA, "product", "number")

# Same as SHOP, but total_amount is stored as a double instead of truncated to an integer.
SHOP_WITH_CENTS = replace(
    SHOP, table_schema=schema_with_cents(SHOP_ORDER_SCHEMA), keep_cents=True
)

# Web orders are priced during ingestion and partitioned by event date.
WEB = Channel(
    WEB_ORDER_SCHEMA,
    ENRICHED_WEB_ORDER_SCHEMA,
    "coffee",
    "num_ordered",
    enrich_web_orders,
)

CHANNELS = {"shop": SHOP, "shop-with-cents": SHOP_WITH_CENTS, "web": WEB}

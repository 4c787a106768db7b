"""Publish data quality findings for staff to review."""

from __future__ import annotations

from reeltally.plans.ingest.feeds import OrderFeeds
from reeltally.plans.publishing.refresh import prefer_published
from reeltally.plans.quality import sheets, source_checks
from reeltally.sources.tables import SourceTables
from reeltally.sources.warehouse import Warehouse

FAULTY_ORDERS_TABLE = "faulty_orders"
DUPLICATE_KEYS_TABLE = "repeated_keys"


def publish_faulty_orders(feeds: OrderFeeds, warehouse: Warehouse) -> None:
    """Overwrite the faulty orders table with the faults found in the latest loadable snapshot."""
    orders = feeds.newest_loadable().orders
    warehouse.replace_table(
        FAULTY_ORDERS_TABLE, sheets.faulty_orders(orders, feeds.settings)
    )


def publish_findings(tables: SourceTables, warehouse: Warehouse) -> dict[str, int]:
    """Publish faulty orders, duplicate keys and rows with nulls, and return row counts by table."""
    publish_faulty_orders(OrderFeeds.of(tables), warehouse)
    read_table = prefer_published(warehouse, tables.read)
    warehouse.replace_table(
        DUPLICATE_KEYS_TABLE, source_checks.repeated_keys(read_table)
    )
    table_names = [
        FAULTY_ORDERS_TABLE,
        DUPLICATE_KEYS_TABLE,
        *source_checks.publish_null_rows(read_table, warehouse),
    ]
    return {name: warehouse.read(name).count() for name in table_names}

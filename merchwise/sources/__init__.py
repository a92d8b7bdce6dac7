"""Readers for the merchandising tables: Parquet folders, catalog tables and JDBC."""

from merchwise.sources.jdbc import scan_jdbc
from merchwise.sources.tables import (
    Tables,
    load_tables,
    read_table,
    scan_products,
    scan_purchase_orders,
    scan_style_images,
    scan_weekly_sales,
)

__all__ = [
    "Tables",
    "load_tables",
    "read_table",
    "scan_jdbc",
    "scan_products",
    "scan_purchase_orders",
    "scan_style_images",
    "scan_weekly_sales",
]

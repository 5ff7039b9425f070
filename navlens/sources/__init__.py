"""Readers of the input tables and writers of result tables."""

from navlens.sources.tables import (
    CATALOGUE_COLUMNS,
    PRICE_COLUMNS,
    catalogue_from_csv,
    load_catalogue,
    load_price_feed,
    read_table,
    typed_catalogue,
    typed_prices,
)
from navlens.sources.export import export_tables, read_csv_table, write_csv_table

__all__ = [
    "CATALOGUE_COLUMNS",
    "PRICE_COLUMNS",
    "catalogue_from_csv",
    "export_tables",
    "load_catalogue",
    "load_price_feed",
    "read_csv_table",
    "read_table",
    "typed_catalogue",
    "typed_prices",
    "write_csv_table",
]

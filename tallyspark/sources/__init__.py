"""Input tables, CSV files and named views."""

from tallyspark.sources.csv import CSV_OPTIONS, MISSING_TOKENS, read_csv
from tallyspark.sources.tables import (
    DAILY_CASES,
    DAILY_VACCINATIONS,
    DELIVERIES,
    MATCHES,
    SCHEMAS,
    read_table,
    table_path,
)
from tallyspark.sources.views import read_view, store_catalog_view, store_view

__all__ = [
    "CSV_OPTIONS",
    "DAILY_CASES",
    "DAILY_VACCINATIONS",
    "DELIVERIES",
    "MATCHES",
    "MISSING_TOKENS",
    "SCHEMAS",
    "read_csv",
    "read_table",
    "read_view",
    "store_catalog_view",
    "store_view",
    "table_path",
]

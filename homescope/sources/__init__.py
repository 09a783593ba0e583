"""Readers for the stored tables: Parquet with declared schemas, or JDBC."""

from homescope.sources.jdbc import JdbcSettings, read_listings_jdbc
from homescope.sources.tables import (
    LISTINGS_SCHEMA,
    PRICE_REQUESTS_SCHEMA,
    TREE_PREDICTIONS_SCHEMA,
    VALUATIONS_SCHEMA,
    read_listings,
    read_price_requests,
    read_table,
    read_tree_predictions,
    read_valuations,
    table_path,
)


def scan_listings(spark, source):
    """All listing rows with the declared raw schema, from a data folder or a database.

    ``source`` is either a folder holding ``listings.parquet`` or ``JdbcSettings``
    (read in parallel ``listing_id`` ranges).
    """
    if isinstance(source, JdbcSettings):
        return read_listings_jdbc(spark, source)
    return read_listings(spark, source)


__all__ = [
    "scan_listings",
    "JdbcSettings", "read_listings_jdbc", "LISTINGS_SCHEMA", "PRICE_REQUESTS_SCHEMA",
    "TREE_PREDICTIONS_SCHEMA", "VALUATIONS_SCHEMA", "read_listings", "read_price_requests",
    "read_table", "read_tree_predictions", "read_valuations", "table_path",
]

"""Listings from a relational database over JDBC, read in parallel ranges.

Connection settings come from configuration: Spark conf keys
``spark.homescope.db.{host,port,user,password,name,url,driver}`` first, then
the environment variables ``DB_HOSTNAME``, ``DB_PORT``, ``DB_USERNAME``,
``DB_PASSWORD`` and ``DB_NAME``. The read is split into ``num_partitions``
ranges of ``listing_id`` so that each task pulls one slice of the table
instead of one task pulling all of it.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from homescope.sources.tables import LISTINGS_SCHEMA

_ENV = {
    "host": "DB_HOSTNAME",
    "port": "DB_PORT",
    "user": "DB_USERNAME",
    "password": "DB_PASSWORD",
    "name": "DB_NAME",
}

# Spark SQL type names of the declared raw listing schema, for ``customSchema``.
_JDBC_TYPES = {
    "LongType()": "BIGINT", "StringType()": "STRING", "IntegerType()": "INT",
    "DoubleType()": "DOUBLE", "TimestampType()": "TIMESTAMP",
}


@dataclass(frozen=True)
class JdbcSettings:
    host: str | None = None
    port: str | None = None
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    name: str | None = None
    url: str | None = None
    driver: str = "org.postgresql.Driver"
    subprotocol: str = "postgresql"

    def jdbc_url(self) -> str:
        if self.url:
            return self.url
        if not (self.host and self.name):
            raise ValueError("database host and name are required to build a JDBC URL")
        port = f":{self.port}" if self.port else ""
        return f"jdbc:{self.subprotocol}://{self.host}{port}/{self.name}"

    @classmethod
    def from_config(cls, spark: SparkSession | None = None, environ=None) -> "JdbcSettings":
        environ = os.environ if environ is None else environ
        values = {}
        for key, env_name in _ENV.items():
            conf_value = spark.conf.get(f"spark.homescope.db.{key}", None) if spark else None
            values[key] = conf_value if conf_value is not None else environ.get(env_name)
        if spark is not None:
            url = spark.conf.get("spark.homescope.db.url", None)
            driver = spark.conf.get("spark.homescope.db.driver", None)
            if url:
                values["url"] = url
            if driver:
                values["driver"] = driver
        return cls(**values)


def listings_custom_schema() -> str:
    """The declared raw schema in the DDL form JDBC's ``customSchema`` expects."""
    return ", ".join(
        f"{f.name} {_JDBC_TYPES[repr(f.dataType)]}" for f in LISTINGS_SCHEMA.fields
    )


def jdbc_read_options(settings: JdbcSettings, table: str, lower: int, upper: int,
                      num_partitions: int, fetch_size: int = 10_000) -> dict[str, str]:
    """Options of one partitioned JDBC read of ``table`` over ``listing_id``."""
    opts = {
        "url": settings.jdbc_url(),
        "dbtable": table,
        "driver": settings.driver,
        "partitionColumn": "listing_id",
        "lowerBound": str(lower),
        "upperBound": str(upper),
        "numPartitions": str(max(1, num_partitions)),
        "fetchsize": str(fetch_size),
        "customSchema": listings_custom_schema(),
    }
    if settings.user is not None:
        opts["user"] = settings.user
    if settings.password is not None:
        opts["password"] = settings.password
    return opts


def read_listings_jdbc(spark: SparkSession, settings: JdbcSettings | None = None,
                       table: str = "listings", num_partitions: int = 64) -> DataFrame:
    """Read the whole listings table in ``num_partitions`` parallel id ranges.

    The id bounds come from one ``min``/``max`` query pushed to the database;
    the ranges only split the work, so rows outside them are still read by the
    first and last partitions.
    """
    settings = settings or JdbcSettings.from_config(spark)
    base = {
        "url": settings.jdbc_url(),
        "driver": settings.driver,
        "query": f"SELECT MIN(listing_id) AS lo, MAX(listing_id) AS hi FROM {table}",
    }
    if settings.user is not None:
        base["user"] = settings.user
    if settings.password is not None:
        base["password"] = settings.password
    bounds = spark.read.format("jdbc").options(**base).load().first()
    lo = int(bounds["lo"]) if bounds and bounds["lo"] is not None else 0
    hi = int(bounds["hi"]) if bounds and bounds["hi"] is not None else 0
    opts = jdbc_read_options(settings, table, lo, hi + 1, num_partitions)
    df = spark.read.format("jdbc").options(**opts).load()
    return df.select([f.name for f in LISTINGS_SCHEMA.fields])

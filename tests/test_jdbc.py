"""JDBC read options built from configuration (no database is contacted)."""

from homescope.sources.jdbc import JdbcSettings, jdbc_read_options, listings_custom_schema


def test_settings_from_environment():
    # Made-up connection settings for the test.
    env = {"DB_HOSTNAME": "db.example", "DB_PORT": "5432", "DB_USERNAME": "reader",
           "DB_PASSWORD": "not-a-real-password", "DB_NAME": "homes"}
    s = JdbcSettings.from_config(None, env)
    assert s.jdbc_url() == "jdbc:postgresql://db.example:5432/homes"
    opts = jdbc_read_options(s, "listings", 10, 1000, 16)
    assert opts["partitionColumn"] == "listing_id"
    assert (opts["lowerBound"], opts["upperBound"], opts["numPartitions"]) == ("10", "1000", "16")
    assert opts["user"] == "reader" and "password" in opts
    assert "not-a-real-password" not in repr(s)


def test_spark_conf_overrides_environment(spark):
    spark.conf.set("spark.homescope.db.host", "conf-host")
    try:
        s = JdbcSettings.from_config(spark, {"DB_HOSTNAME": "env-host", "DB_NAME": "homes"})
        assert s.host == "conf-host"
    finally:
        spark.conf.unset("spark.homescope.db.host")


def test_custom_schema_declares_raw_text():
    ddl = listings_custom_schema()
    assert ddl.startswith("listing_id BIGINT, mls_number STRING, price STRING")
    assert "listed_at TIMESTAMP" in ddl

"""Ready-to-run jobs over a folder of tables.

Each job takes a ``SparkSession`` and a folder holding ``topic_messages``,
``bronze_events``, ``silver_events`` and ``quarantine_history`` (one Parquet
table each, ``<folder>/<name>.parquet``) and returns its result as a
DataFrame. Jobs that write tables do so in a fresh folder under the session's
``spark.checkpoint.dir`` and return what they wrote, read back.
"""

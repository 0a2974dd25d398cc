"""Spark-native enrichment and analytics for a national business register.

The package turns the register's establishment, legal-unit and geolocation
tables into a published table of sites with their legal name, address, dates,
age and priority-zone status, and runs the reports, quality checks, change-feed
merges and streaming jobs built around it.

Layout:

* ``functions``: Column expressions (names, addresses, dates, zone codes).
* ``operators``: DataFrame operators (schema tidying, filters, joins, ranking).
* ``sources``: readers and writers (Parquet, spreadsheet CSV, label files).
* ``plans``: pipelines and reports built from the operators.
* ``streaming``: Structured Streaming jobs over the change feed.
* ``jobs``: one ``(spark, base_dir)`` entry point per named job.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]

"""Catalogue of the register's input tables.

A data set is a folder holding one Parquet file (or folder) per table, named
``<table>.parquet``. Callers pass the folder; nothing here names a location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LEGAL_UNITS = "legal_units"
ESTABLISHMENTS = "establishments"
GEOLOCATIONS = "geolocations"
ZONE_LABELS = "zone_labels"
ZONE_FEATURES = "zone_features"
ZONE_LABEL_FILES = "zone_label_files"
ESTABLISHMENT_CHANGES = "establishment_changes"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Lazy Parquet scan of one table of the data set."""
    return spark.read.parquet(table_path(base_dir, name))

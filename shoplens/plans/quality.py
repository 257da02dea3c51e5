"""Load-time validation of the shop tables, as a job over a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators.workspace import new_run_folder
from shoplens.sources.validation import read_validated, validate_tables


def run_shop_table_validation(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Check every shop table and set orphan rows aside under ``quarantine/<table>``."""
    return validate_tables(read_validated(spark, folder), quarantine or new_run_folder(spark, "quarantine"))

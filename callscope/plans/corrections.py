"""Jobs that bring stored tables and published reports in line with later deliveries."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from callscope.operators.amendments import CallTable
from callscope.operators.reports import monthly_report, typed_report_rows
from callscope.operators.versions import DeliveryTable, changed_figures, version_history


def restate_monthly_report(spark: SparkSession, table: CallTable, changes: DataFrame, path: str) -> DataFrame:
    """Merge corrections into the call table, store its monthly report anew and list every figure that changed.

    `path` is a new folder; it receives the report as it was (`published`), as
    it is now (`restated`) and the list of changes, which is returned. Merging
    the same corrections again changes no figure.
    """
    def store(report: DataFrame, name: str) -> DataFrame:
        target = os.path.join(path, name)
        report.write.parquet(target)
        return spark.read.parquet(target)

    published = store(monthly_report(typed_report_rows(table.read())), "published")
    table.merge(changes)
    restated = store(monthly_report(typed_report_rows(table.read())), "restated")
    return store(changed_figures(published, restated, "month"), "changes")


def store_version_history(spark: SparkSession, table: DeliveryTable, path: str) -> DataFrame:
    """Write the history of all calls whose deliveries the table holds to the new folder `path`, and return it."""
    version_history(table.read()).write.parquet(path)
    return spark.read.parquet(path)

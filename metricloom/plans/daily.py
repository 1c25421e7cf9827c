"""Incremental log processing by UTC arrival date. Past arrival dates cannot receive new rows."""

from datetime import date

from pyspark.sql import Column, DataFrame

from metricloom.sinks.table import Table


def get_pending_days(
    rows: DataFrame, date_col: Column, table: Table, before: date | None = None
) -> list[date]:
    """Return the days in `rows` that have not been committed to `table`, earliest first.

    While rows are still arriving, pass the first incomplete day as `before` to defer it to a later run.
    """
    days = sorted(row[0] for row in rows.select(date_col).distinct().collect())
    return [
        day
        for day in days
        if day.isoformat() not in table.batches and (before is None or day < before)
    ]

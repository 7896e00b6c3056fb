"""Naming helpers for temporary columns."""

from pyspark.sql import DataFrame


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it collides with no column in ``df``. ``name`` must be lowercase."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name

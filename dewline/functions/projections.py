"""Projections that evaluate expensive expressions only once per row."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline


def with_fields_once(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as columns, evaluating it once per row regardless of downstream operations.

    Predicate pushdown inlines projected expressions into the filter, so each condition on a parsed field
    would parse the text again. Using a generator blocks that pushdown.
    """
    return df.select("*", inline(array(struct)))


def with_columns_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add new columns like ``withColumns``, evaluating each once per row via :func:`with_fields_once`."""
    return with_fields_once(
        df, F.struct(*(column.alias(name) for name, column in columns.items()))
    )

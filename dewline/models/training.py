"""Shared training helpers for the MLlib models."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit


def feature_vector(features: Sequence[Column | str]) -> Column:
    """Assemble numeric or boolean columns into an MLlib vector."""
    columns = (
        col(feature) if isinstance(feature, str) else feature for feature in features
    )
    return array_to_vector(array(*(column.cast("double") for column in columns)))


def build_training_data(
    examples: DataFrame, features: Sequence[str], label: Column, priors: Sequence[float]
) -> DataFrame:
    """Return ``features`` and ``label`` for each example, plus a zero-vector row for each label in ``priors``.

    The synthetic rows have negligible effect given enough real data. They let a new site with no history
    or no recorded breach train a neutral model instead of raising an error.
    """
    training_df = examples.select(
        feature_vector(features).alias("features"), label.cast("double").alias("label")
    )
    synthetic_df = examples.sparkSession.range(1, numPartitions=1).select(
        feature_vector([lit(0.0)] * len(features)).alias("features"),
        explode(lit([float(prior) for prior in priors])).alias("label"),
    )
    return training_df.unionByName(synthetic_df)

"""Readers for input tables, each stored as ``NAME.parquet`` (a file or directory) under a data directory."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from dewline.functions.topics import CHANNELS, Channel
from dewline.schemas import TABLE_SCHEMAS, as_struct
from dewline.sources.locations import StoragePath


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a batch DataFrame with exactly the columns of its declared schema."""
    schema = as_struct(TABLE_SCHEMAS[name])
    return (
        spark.read.schema(schema)
        .parquet(table_path(data_dir, name))
        .select(schema.names)
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a streaming DataFrame that also picks up new files."""
    return spark.readStream.schema(TABLE_SCHEMAS[name]).parquet(
        streamable_path(spark, table_path(data_dir, name))
    )


def read_records(spark: SparkSession, data_dir: str, channel: Channel) -> DataFrame:
    """Read a channel's stored broker records and add the ``kind`` and ``site`` columns."""
    return channel.label(read_table(spark, data_dir, channel.name))


def read_all_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the stored records of all channels, with the channel name in the ``feed`` column."""
    dfs = (
        read_records(spark, data_dir, channel).withColumn("feed", lit(channel.name))
        for channel in CHANNELS
    )
    return reduce(DataFrame.unionByName, dfs)


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame the optimizer knows is empty, so joins and unions with it can be optimized away."""
    null_cols = [
        lit(None).cast(field.dataType).alias(field.name) for field in as_struct(schema)
    ]
    return spark.range(1).select(null_cols).limit(0)


def streamable_path(spark: SparkSession, path: str) -> str:
    """Return a path for ``readStream``, which rejects a single file but accepts a glob that matches it."""
    if not StoragePath(spark, path).is_file():
        return path
    parent_dir, separator, name = path.rpartition("/")
    return f"{parent_dir}{separator}{{{name}}}"

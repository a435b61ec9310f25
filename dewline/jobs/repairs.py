"""Write repaired readings to separate tables, leaving the originals unchanged."""

from pyspark.sql import DataFrame

from dewline.functions.times import utc_date
from dewline.operators.repairs import correct_event_times, recover_malformed_readings
from dewline.sources.outputs import VersionedTable, replace_table
from dewline.sources.workspace import cached


def write_recovered_readings(
    sensor_records: DataFrame, table: str, quarantine: str
) -> DataFrame:
    """Write recovered readings, quarantine unrecoverable ones with their payload, and return both tables' rows."""
    with cached(recover_malformed_readings(sensor_records)) as readings:
        recovered = replace_table(readings.filter("usable").drop("payload"), table)
        quarantined = replace_table(readings.filter("NOT usable"), quarantine)
    return recovered.unionByName(quarantined.drop("payload"))


def write_time_corrected_archive(readings: DataFrame, table: str) -> DataFrame:
    """Write and return readings with original and corrected timestamps, partitioned by corrected UTC day."""
    corrected = correct_event_times(readings).withColumn(
        "corrected_day", utc_date("corrected_time")
    )
    archive = VersionedTable(
        readings.sparkSession, table, corrected.schema, ["corrected_day"]
    )
    archive.replace(corrected)
    return archive.read().drop("corrected_day")

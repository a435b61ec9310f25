"""Load uploaded rule files into tables and track each rule's validity history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, size, when

from dewline.operators.rule_history import build_validity_intervals
from dewline.operators.rules import (
    DEFAULT_THRESHOLDS,
    Thresholds,
    parse_rules_lenient_per_file,
    find_malformed_rules,
    parse_rules_typed,
)
from dewline.scaling.joins import join_lookup
from dewline.schemas import RULE_BODY_SCHEMA
from dewline.sources.outputs import VersionedTable, replace_table
from dewline.sources.rule_files import unusable_uploads, uploaded_rule_cells


def load_typed_rules(uploads: DataFrame, table: str, report: str) -> DataFrame:
    """Write and return the rules as parsed for window alerts. Missing and incomplete files are listed in ``report``."""
    replace_table(unusable_uploads(uploads), report)
    cells = (
        uploaded_rule_cells(uploads)
        .filter(size("missing_columns") == 0)
        .drop("missing_columns")
    )
    return replace_table(parse_rules_typed(cells), table)


def load_lenient_rules(
    uploads: DataFrame,
    table: str,
    report: str,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Write and return the rules as parsed for reading alerts. Rejected records are listed in ``report``."""
    cells = uploaded_rule_cells(uploads).drop("missing_columns")
    replace_table(find_malformed_rules(cells), report)
    return replace_table(
        parse_rules_lenient_per_file(uploads, cells, thresholds), table
    )


class RuleValidityTable:
    """An SCD Type 2 table with the validity interval of each version of each rule."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = f"site STRING, cond_id BIGINT, valid_from TIMESTAMP, valid_to TIMESTAMP, {RULE_BODY_SCHEMA}, state STRING"
        self._table = VersionedTable(spark, path, schema, partition_by=["state"])

    def merge(self, versions: DataFrame) -> None:
        """Merge complete versions, which must be loaded in chronological order. Only open intervals are rewritten.

        Versions saved at or before a site's last known change are ignored, so loads are idempotent.
        """
        open_intervals = None
        if self._table.partitions():
            changed_at = F.max(greatest("valid_from", "valid_to")).alias("changed_at")
            joined = join_lookup(
                versions, self.read().groupBy("site").agg(changed_at), ["site"], "left"
            )
            versions = joined.filter(
                col("changed_at").isNull() | (col("saved_at") > col("changed_at"))
            )
            open_intervals = self._table.read([("open",)])
        state = when(col("valid_to").isNull(), "open").otherwise("closed")
        self._table.replace(
            build_validity_intervals(versions, open_intervals).withColumn(
                "state", state
            ),
            [("open",)],
        )

    def read(self) -> DataFrame:
        """Return all validity intervals, both open and closed."""
        return self._table.read().drop("state")

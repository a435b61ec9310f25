"""Plans for loading rule files and evaluating saved rules against archived readings."""

from pyspark.sql import DataFrame, SparkSession

from dewline.jobs.rule_tables import (
    RuleValidityTable,
    load_lenient_rules,
    load_typed_rules,
)
from dewline.operators import reading_alerts, redundancy, rule_history
from dewline.plans import inputs
from dewline.plans import sql_parts as sql
from dewline.sources.tables import read_table
from dewline.sources.workspace import new_work_folder


def load_rules_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load uploaded rule files for window alerts, setting invalid cells to null and keeping their rows."""
    work_dir = new_work_folder(spark, "typed-rules")
    return load_typed_rules(
        read_table(spark, data_dir, "rule_files"),
        f"{work_dir}/rules",
        f"{work_dir}/unusable_files",
    )


def load_rules_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load uploaded rule files for reading alerts, using fallback thresholds for files with no valid rules."""
    work_dir = new_work_folder(spark, "lenient-rules")
    return load_lenient_rules(
        read_table(spark, data_dir, "rule_files"),
        f"{work_dir}/rules",
        f"{work_dir}/dropped_records",
    )


def rule_band_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify saved bands as unused, half, inverted or full, and flag those that make every reading alert."""
    return rule_history.classify_bands(inputs.rule_history(spark, data_dir))


BAND_CHECK_SQL = f"""
    SELECT site, saved_at, rule_no, metric, low, high,
           CASE WHEN coalesce(low, high) IS NULL THEN 'unused' WHEN low + high IS NULL THEN 'half'
                WHEN low > high THEN 'inverted' ELSE 'full' END AS band,
           coalesce(max(low) FILTER (high IS NOT NULL) OVER saved > min(high) FILTER (low IS NOT NULL) OVER saved,
                    false) AS always_alerts
    FROM {sql.unpivot_bands(sql.SAVED_RULES)} WINDOW saved AS (PARTITION BY site, saved_at, metric)"""


def rule_validity_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge rule versions into a validity interval table in two chronological batches and return the table."""
    validity_table = RuleValidityTable(spark, new_work_folder(spark, "rule-validity"))
    for batch_df in inputs.split_at_time_midpoint(
        inputs.rule_history(spark, data_dir), "saved_at"
    ):
        validity_table.merge(batch_df)
    return validity_table.read()


_RULE_FORM_SQL = ", ".join(rule_history.RULE_DEFINITION_COLUMNS)

RULE_VALIDITY_SQL = f"""
    WITH versions AS (SELECT *, row_number() OVER (PARTITION BY site ORDER BY saved_at) AS n FROM {sql.VERSIONS}),
    winners AS (
        SELECT * REPLACE ({sql.to_utc("saved_at")} AS saved_at) FROM rule_history WHERE cond_id IS NOT NULL
        QUALIFY rule_no = max(rule_no) OVER (PARTITION BY site, saved_at, cond_id)),
    runs AS (
        SELECT site, cond_id, {_RULE_FORM_SQL}, run, min(saved_at) AS valid_from, max(n) + 1 AS n
        FROM (SELECT *, n - row_number() OVER (PARTITION BY site, cond_id, {_RULE_FORM_SQL} ORDER BY n) AS run
              FROM winners JOIN versions USING (site, saved_at))
        GROUP BY ALL)
    SELECT site, cond_id, valid_from, saved_at AS valid_to, {_RULE_FORM_SQL}
    FROM runs LEFT JOIN versions USING (site, n)"""


def reading_alerts_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each archived reading against its site's rules as of the event time."""
    return reading_alerts.reading_alerts_as_of(
        inputs.readings(spark, data_dir), inputs.rule_history(spark, data_dir)
    )


AS_OF_ALERTS_SQL = f"""
    SELECT site, sensor_id, event_time, metric, value, saved_at, rule_no, code
    FROM (SELECT r.*, saved_at FROM {sql.unpivot_metrics(sql.READINGS)} r
          ASOF JOIN {sql.VERSIONS} v ON r.site = v.site AND event_time >= saved_at)
    JOIN {sql.unpivot_bands(sql.SAVED_RULES)} USING (site, saved_at, metric) WHERE {sql.IS_OUTSIDE_BAND}"""


def rule_change_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the window alerts that each site's latest rule change would add or remove across the archive."""
    return rule_history.backtest_latest_change(
        inputs.readings(spark, data_dir), inputs.rule_history(spark, data_dir)
    )


BACKTEST_SQL = f"""
    WITH aged AS (SELECT *, dense_rank() OVER (PARTITION BY site ORDER BY saved_at DESC) AS age FROM {sql.SAVED_RULES}),
    raised AS (
        SELECT site, code, window_start, bool_or(age = 2 AND {sql.breaks_rule()}) AS under_old,
               bool_or(age = 1 AND {sql.breaks_rule()}) AS under_new
        FROM aged LEFT JOIN {sql.means(sql.READINGS)} USING (site)
        WHERE age <= 2 AND site IN (SELECT site FROM aged WHERE age = 2) GROUP BY ALL)
    SELECT site, code, count(*) FILTER (under_old AND under_new) AS in_both,
           count(*) FILTER (under_old AND NOT under_new) AS only_old,
           count(*) FILTER (under_new AND NOT under_old) AS only_new
    FROM raised GROUP BY ALL"""


def rule_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved band's hit rate on its site's archive to find thresholds that are noisy or never fire."""
    return rule_history.compute_band_hit_rates(
        inputs.readings(spark, data_dir), inputs.rule_history(spark, data_dir)
    )


HIT_RATES_SQL = f"""
    SELECT site, saved_at, rule_no, metric, count(value) AS checked, count(*) FILTER (value < low) AS below,
           count(*) FILTER (value > high) AS above, count(*) FILTER (value < low OR value > high) AS hits,
           hits / nullif(checked, 0) AS hit_rate
    FROM {sql.unpivot_bands(sql.SAVED_RULES)}
    LEFT JOIN (FROM {sql.unpivot_metrics("readings")} WHERE NOT isnan(value)) USING (site, metric)
    WHERE low IS NOT NULL AND high IS NOT NULL GROUP BY site, saved_at, rule_no, metric"""


def redundant_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rules that never alert unless another rule in the same saved version also does."""
    return redundancy.find_redundant_rules(inputs.rule_history(spark, data_dir))


# Evaluate each rule on test values at, between and beyond all bounds in its version.
REDUNDANT_RULES_SQL = f"""
    WITH acting AS (SELECT *, unnest(['window', 'reading']) AS job FROM {sql.unpivot_bands(sql.SAVED_RULES)}),
    edges AS (SELECT DISTINCT site, saved_at, unnest([low, high, -1e300, 1e300]) AS edge FROM acting),
    trials AS (
        SELECT DISTINCT site, saved_at, (a.edge + b.edge) / 2 AS value
        FROM edges a JOIN edges b USING (site, saved_at)),
    alerts AS (
        SELECT site, saved_at, job, rule_no, metric, value,
               count(*) OVER (PARTITION BY site, saved_at, job, metric, value) AS rules,
               count(*) OVER (PARTITION BY site, saved_at, job, rule_no) AS cases
        FROM acting JOIN trials USING (site, saved_at)
        WHERE (job = 'window' OR low + high IS NOT NULL) AND (value < low OR value > high)),
    covers AS (
        SELECT site, saved_at, job, own.rule_no, other.rule_no AS other_no
        FROM alerts own JOIN alerts other USING (site, saved_at, job, metric, value)
        WHERE own.rule_no <> other.rule_no GROUP BY ALL HAVING count(*) = max(own.cases))
    SELECT site, saved_at, rule_no, job, count(rules) = 0 AS never_alerts, min(other_no) AS covered_by
    FROM (SELECT DISTINCT site, saved_at, job, rule_no FROM acting)
    LEFT JOIN alerts USING (site, saved_at, job, rule_no) LEFT JOIN covers USING (site, saved_at, job, rule_no)
    GROUP BY ALL HAVING coalesce(min(rules), 2) > 1"""

"""Tests for rule loading and matching. The malformed rule files are synthetic."""

import csv
import io
import random
import re

import pytest
from pyspark.sql.functions import col

from dewline.jobs.rule_tables import load_lenient_rules, load_typed_rules
from dewline.operators.rules import RuleSet, parse_rules_typed
from dewline.operators.windows import INSIDE, Windows, window_alerts, window_means
from dewline.plans.rules import load_rules_lenient, load_rules_typed
from dewline.schemas import BOUNDS, RULE_FILE_COLUMNS, TABLE_SCHEMAS
from dewline.sources.tables import read_table
from tests.builders import (
    at,
    write_tables,
    make_df,
    readings,
    make_rule_cells,
    rule_file,
)
from tests.comparing import assert_same_rows, collect_rows

COMFORT = [
    "1,0,40,-999,-999,dry,",
    "2,60,100,-999,-999,wet,",
    "3,-999,-999,-300,30,cold,",
    "4,-999,-999,40,300,hot,",
]


def window_codes(spark, rule_lines, t_avg, h_avg, **options):
    means_df = make_df(spark, [(t_avg, h_avg)], "t_avg DOUBLE, h_avg DOUBLE")
    return sorted(
        row.code
        for row in window_alerts(
            means_df, parse_rules_typed(make_rule_cells(spark, *rule_lines)), **options
        ).collect()
    )


def test_recorded_windows_reproduce_all_45_alerts(spark):
    # Each row holds a window's mean temperature, mean humidity and the single comfort rule it satisfied, if any.
    recorded_windows = [
        (35.89448275862069, 54.67068965517242, None),
        (38.60827586206897, 53.27896551724138, None),
        (36.79333333333333, 48.44, None),
        (34.45333333333333, 51.14777777777778, None),
        (33.057500000000005, 62.51625, "wet"),
        (34.38111111111111, 60.36, "wet"),
        (44.97, 43.11, "hot"),
        (37.14, 50.706666666666656, None),
        (37.52285714285714, 50.36619047619048, None),
        (36.29208333333333, 48.75333333333334, None),
        (34.82183333333333, 47.36216666666667, None),
        (34.763773584905664, 48.72971698113208, None),
    ]
    means_df = make_df(
        spark, recorded_windows, "t_avg DOUBLE, h_avg DOUBLE, met STRING"
    )
    expected = [
        (t_avg, code)
        for t_avg, _, satisfied_code in recorded_windows
        for code in ("dry", "wet", "cold", "hot")
        if code != satisfied_code
    ]
    assert len(expected) == 45
    assert_same_rows(
        window_alerts(
            means_df, parse_rules_typed(make_rule_cells(spark, *COMFORT))
        ).select("t_avg", "code"),
        expected,
    )


def test_inside_match_mode_alerts_on_values_within_bounds(spark):
    assert window_codes(spark, COMFORT, 56.6, 58.1, match=INSIDE) == ["hot"]
    with pytest.raises(ValueError, match="outside, inside"):
        window_codes(spark, COMFORT, 56.6, 58.1, match="around")


def test_window_length_slide_and_grouping_are_configurable(spark):
    means_df = window_means(
        readings(spark, [(1, 0, 10.0), (2, 10, 20.0)]), Windows(20, 10), by=()
    )
    expected = [(at(-10), 10.0), (at(0), 15.0), (at(10), 20.0)]
    assert_same_rows(means_df.select("window_start", "t_avg"), expected)


@pytest.mark.parametrize("inline_rules", [2, 3])
def test_matches_large_rule_set_without_join_or_shuffle(spark, inline_rules):
    rule_set = RuleSet(make_df(spark, [(2,), (2,), (4,)], "limit BIGINT"), inline_rules)
    matches_df = rule_set.match(spark.range(5), col("id") >= col("limit") + 1)
    assert_same_rows(matches_df, [(3, 2), (3, 2), (4, 2), (4, 2)])
    assert not re.search(
        "Exchange|Join", matches_df._jdf.queryExecution().executedPlan().toString()
    )


@pytest.fixture(scope="module")
def uploads(spark, sample_dir):
    rng = random.Random(2)
    cells = [
        "",
        " ",
        "7",
        " +7 ",
        "6.5",
        "-999",
        ".5e1",
        "5.",
        "1d",
        "NaN",
        "2147483648",
        'a,"b"\r\n\nc',
        "031",
        "é\\",
    ]
    file_contents = [
        None,
        "",
        "\n\n",
        ",".join(RULE_FILE_COLUMNS),
        f"{','.join(RULE_FILE_COLUMNS)}\n" + '\n""\n,\n1,2,3,4,5,a"b,"c"d',
    ]
    file_contents.append(
        f"{','.join(RULE_FILE_COLUMNS)}\n1,,,,,long,"
        + '"'
        + 'many ""quotes"", ' * 5000
        + '"'
    )
    for _ in range(150):
        buffer = io.StringIO()
        writer = csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n"]))
        writer.writerow(rng.sample([*RULE_FILE_COLUMNS, "ID"], rng.choice([8, 8, 7])))
        writer.writerows(
            rng.choices(cells, [30, *[1] * 13], k=rng.randint(0, 9)) for _ in range(4)
        )
        file_contents.append(buffer.getvalue())
    return [
        *collect_rows(read_table(spark, sample_dir, "rule_files")),
        *((str(i), text) for i, text in enumerate(file_contents)),
    ]


def reference_parse_records(text):
    header, *rows = [
        row for row in csv.reader(io.StringIO(text or "", newline="")) if row
    ] or [[]]
    return header, [
        {name: dict(zip(header, row)).get(name) or None for name in RULE_FILE_COLUMNS}
        for row in rows
    ]


def reference_parse_numbers(record):
    def parse_number(cell, pattern, numeric_type):
        return (
            numeric_type(cell)
            if cell and re.fullmatch(pattern, cell.strip(" "))
            else None
        )

    cond_id = parse_number(record["id"], r"[+-]?\d+", int)
    bounds = (
        parse_number(record[bound], r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", float)
        for bound in BOUNDS
    )
    return [
        cond_id if cond_id is None or -(2**31) <= cond_id < 2**31 else None,
        *bounds,
    ]


def test_typed_loading_matches_python_csv_reader(spark, uploads, tmp_path):
    expected, rejected_files = [], []
    for path, text in uploads:
        header, rows = reference_parse_records(text)
        if set(RULE_FILE_COLUMNS) <= set(header):
            expected += [
                (
                    path,
                    rule_no,
                    *reference_parse_numbers(row),
                    row["code"],
                    row["message"],
                )
                for rule_no, row in enumerate(rows, 1)
            ]
        else:
            rejected_files.append((path, "missing" if text is None else "incomplete"))
    files_df = make_df(spark, uploads, TABLE_SCHEMAS["rule_files"])
    assert_same_rows(
        load_typed_rules(files_df, f"{tmp_path}/rules", f"{tmp_path}/report"), expected
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/report").select("file_path", "problem"),
        rejected_files,
    )


def test_lenient_loading_matches_python_csv_reader(spark, uploads, tmp_path):
    expected, rejected_rules = [], []
    for path, text in uploads:
        valid_rules = []
        for rule_no, row in enumerate(reference_parse_records(text)[1], 1):
            row_with_defaults = {
                name: row[name] or ("0" if name == "id" else "-999")
                for name in ("id", *BOUNDS)
            }
            if None in reference_parse_numbers(row_with_defaults):
                rejected_rules.append((path, rule_no))
            else:
                valid_rules.append(
                    (
                        path,
                        rule_no,
                        *reference_parse_numbers(row_with_defaults),
                        row["code"] or "",
                        row["message"] or "",
                    )
                )
        expected += valid_rules or [
            (path, 0, 0, 20.0, 80.0, 40.0, 9999.0, "manual", "Manual threshold alert")
        ]
    files_df = make_df(spark, uploads, TABLE_SCHEMAS["rule_files"])
    assert_same_rows(
        load_lenient_rules(files_df, f"{tmp_path}/rules", f"{tmp_path}/report"),
        expected,
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/report").select("file_path", "rule_no"),
        rejected_rules,
    )


def test_file_with_missing_columns_loads_only_in_lenient_mode(spark, tmp_path):
    files = [
        ("full", f"{','.join(RULE_FILE_COLUMNS)}\n1,x,,,,a,"),
        ("short", "id,code\n2,b"),
        ("missing", None),
    ]
    data_dir = write_tables(
        tmp_path, rule_files=make_df(spark, files, TABLE_SCHEMAS["rule_files"])
    )
    assert collect_rows(load_rules_typed(spark, data_dir)) == [
        ("full", 1, 1, None, None, None, None, "a", None)
    ]
    lenient_df = load_rules_lenient(spark, data_dir).select(
        "file_path", "rule_no", "code"
    )
    assert_same_rows(
        lenient_df, [("full", 0, "manual"), ("short", 1, "b"), ("missing", 0, "manual")]
    )

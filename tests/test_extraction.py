"""Tests for extraction output files. The corrupted texts and lines are synthetic test data."""

import csv
import re
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.helpers import (
    assert_same_rows,
    time_at,
    rows_of,
    run_named_query,
    write_tables,
)
from wardflow.plans import extraction
from wardflow.sources.extracts import EXTRACT_SCHEMAS, read_extract
from wardflow.sources.tables import SCHEMAS, MissingColumnError


def records_in(extract_dir: Path) -> list[dict]:
    """Read the rows of an extract's CSV files in filename order, as an external tool would."""
    records = []
    for path in sorted(extract_dir.glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            records += csv.DictReader(file)
    return records


def assert_ordered_by_stay_and_time(extract_dir: Path):
    sort_keys = [
        (int(row["icustay_id"] or -1), row["charttime"])
        for row in records_in(extract_dir)
    ]
    assert sort_keys and sort_keys == sorted(sort_keys)


def test_rerun_overwrites_stale_and_partial_output(spark, messy_dir, tmp_path):
    for stale_file in (
        "hr/part-99999.csv",
        "gcs/_temporary/0/part-0.csv",
        "aids/part-1.csv",
    ):
        (tmp_path / stale_file).parent.mkdir(parents=True)
        (tmp_path / stale_file).write_text("subject_id\n12345\n")
    counts_df = extraction.extract_all(spark, messy_dir, str(tmp_path))

    expected = run_named_query(messy_dir, "extract_all")
    assert_same_rows(counts_df, expected)
    written_counts = {
        extract_dir.name: len(records_in(extract_dir))
        for extract_dir in tmp_path.iterdir()
    }
    assert written_counts == dict(rows_of(expected, "extract_name", "n_rows"))
    assert "icustay_id" in records_in(tmp_path / "hr")[0]
    assert "icustay_id" not in records_in(tmp_path / "fio2")[0]
    assert_ordered_by_stay_and_time(tmp_path / "gcs")


def test_single_file_option_writes_one_file_per_extract(spark, messy_dir, tmp_path):
    extraction.extract_all(spark, messy_dir, str(tmp_path), single_file=True)
    assert sorted(path.parent.name for path in tmp_path.glob("*/*.csv")) == sorted(
        EXTRACT_SCHEMAS
    )
    (empty_extract,) = tmp_path.glob("bilirubin/*.csv")
    assert empty_extract.read_text() == "row_id,subject_id,hadm_id,charttime,value\n"
    assert_ordered_by_stay_and_time(tmp_path / "gcs")


def test_edge_case_texts_round_trip_through_csv(spark, tmp_path):
    texts = [" a ", 'say "b"', '"', "c,d", "e\nf", "g\r\nh", "i\rj", "\n\n", "k\\"]
    texts += ["#", "é３", "\0x", "long " * 20_000]
    rows = [
        (n, 1, None, None, 40055, time_at(2, 30), text) for n, text in enumerate(texts)
    ]
    output_dir = tmp_path / "out"
    extraction.urine_extract(
        spark, write_tables(tmp_path / "in", outputevents=rows), str(output_dir)
    )

    extract_df = read_extract(spark, str(output_dir), "urine")
    assert rows_of(extract_df, "row_id", "charttime", "value") == [
        (n, time_at(2, 30), text) for n, text in enumerate(texts)
    ]
    assert [row["value"] for row in records_in(output_dir / "urine")] == texts


def test_missing_column_raises_before_writing(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in")
    services_path = tmp_path / "in" / "services.parquet"
    pq.write_table(
        pq.read_table(services_path).drop_columns("curr_service"), services_path
    )
    with pytest.raises(MissingColumnError, match="curr_service"):
        extraction.extract_all(spark, data_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def parse_field(text: str, data_type: str):
    parsers = {"bigint": int, "int": int, "double": float, "string": str}
    try:
        if data_type == "timestamp_ntz":
            return datetime.strptime(text.strip(" "), "%Y-%m-%d %H:%M:%S")
        return parsers[data_type](text) if text else None
    except ValueError:
        return None


def reference_parse(lines: list[tuple]) -> dict[str, list[dict]]:
    tables = {name: [] for name in extraction.SOURCE_TABLES}
    for path, line_no, line in lines:
        fields = next(csv.reader([line]))
        if line_no == 1:
            table = re.split("[-/]", path.removesuffix(".csv"))[-1].lower()
            header = [name.lower() for name in fields]
        elif len(fields) == len(header):
            record = dict(zip(header, fields))
            columns = (column.split() for column in SCHEMAS[table].split(", "))
            tables[table].append(
                {
                    name: parse_field(record[name], data_type)
                    for name, data_type in columns
                }
            )
    return tables


def test_extraction_from_csv_lines_matches_parsed_tables(spark, medium_dir, tmp_path):
    lines = rows_of(pq.read_table(f"{medium_dir}/csv_lines.parquet"))
    parsed_dir = write_tables(tmp_path / "parsed", **reference_parse(lines))
    assert_same_rows(
        extraction.extract_all_from_csv(spark, medium_dir, str(tmp_path / "a")),
        extraction.extract_all(spark, parsed_dir, str(tmp_path / "b")),
    )
    for name in EXTRACT_SCHEMAS:
        actual, expected = (
            sorted(map(str, records_in(tmp_path / subdir / name))) for subdir in "ab"
        )
        assert actual == expected


def test_extraction_from_csv_files_preserves_null_and_duplicate_ids(spark, tmp_path):
    stay_line = "7,1,5,2203-01-01 00:00:00,2203-01-09 00:00:00"
    input_files = {
        "PATIENTS.csv": [
            "DOB,SUBJECT_ID",
            *["2150-01-01 00:00:00,1"] * 2,
            "2150-01-01 00:00:00,",
        ],
        "x/icustays": [
            "icustay_id,subject_id,hadm_id,intime,outtime",
            stay_line,
            stay_line,
            stay_line + ",9",
        ],
        "x/new-admissions.csv": ["hadm_id,admission_type", "5,URGENT", ",URGENT"],
        "DIAGNOSES_ICD.csv": ["subject_id,icd9_code", ",042", "n/a,042", "1,042"],
        "README": ["not a table"],
    }
    for name, lines in input_files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text("\r\n".join(lines))
    counts_df = extraction.extract_all_from_csv(spark, str(tmp_path))
    assert counts_df.count() == 19
    assert rows_of(counts_df.filter("n_rows > 0")) == [
        ("admission_type", 2, 1),
        ("aids", 2, 1),
        ("icustays", 4, 1),
        ("patients", 2, 1),
    ]

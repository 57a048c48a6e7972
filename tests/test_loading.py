"""Test ingestion of CSV deliveries. The malformed lines are synthetic."""

import pyarrow.parquet as pq

from tests.helpers import (
    assert_same_rows,
    time_at,
    rows_of,
    run_named_query,
    write_tables,
)
from wardflow.plans import loading
from wardflow.session import temporary_settings
from wardflow.sources.deliveries import read_lines


def to_line_rows(files: dict[str, list[str]]) -> list[tuple]:
    return [
        (path, n, line)
        for path, lines in files.items()
        for n, line in enumerate(lines, 1)
    ]


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    names = ("a.csv", "b +c.csv")
    files = {name: [f"{name},{n}" * (n % 4) for n in range(1, 500)] for name in names}
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        lines = rows_of(read_lines(spark, str(tmp_path)))
    assert [(path.split("/")[-1], n, line) for path, n, line in lines] == to_line_rows(
        files
    )


def test_views_union_files_by_column_name(spark, tmp_path):
    files = {
        "1/WARDS.csv": ['"ID","NAME"', '1,"East, ""old"""', "2", "3,a,b", ""],
        "2/annex-wards": ["name,Bed.Count,id", "West,12,4"],
    }
    summary_df = loading.csv_register_tables(
        spark, write_tables(tmp_path, csv_lines=to_line_rows(files))
    )
    assert rows_of(summary_df) == [("wards", 2, 2, 2)]
    assert rows_of(spark.sql("SELECT id, name, `bed.count` FROM wards")) == [
        ("1", 'East, "old"', None),
        ("4", "West", "12"),
    ]
    assert rows_of(spark.sql("SELECT count(*) FROM wards")) == [(2,)]


def test_every_line_is_loaded_or_quarantined(spark, tmp_path):
    header = "SUBJECT_ID,DESK,ROW_ID,VALUE"
    files = {
        "chartevents.csv": [
            header,
            "1,D,10, x ",
            "",
            "1,D,11",
            header,
            ",D,12,x",
            "1,,10,",
        ]
    }
    lines = [*to_line_rows(files), ("lost/chartevents.csv", 2, "1,D,13,x")]
    data_dir = write_tables(tmp_path / "in", csv_lines=lines)
    output_dir = tmp_path / "out"
    for _ in range(2):
        loaded_df = loading.csv_chartevents_load(spark, data_dir, str(output_dir))

    assert rows_of(loaded_df, "line_no", "row_id", "itemid", "value") == [
        (2, 10, None, " x "),
        (7, 10, None, None),
    ]
    assert rows_of(pq.read_table(output_dir / "quarantine")) == [
        ("chartevents.csv", 4, "1,D,11", "wrong number of fields"),
        ("chartevents.csv", 5, header, "no readable row_id"),
        ("chartevents.csv", 6, ",D,12,x", "no readable subject_id"),
        ("lost/chartevents.csv", 2, "1,D,13,x", "file has no header"),
    ]


def test_merge_matches_sequential_upserts(spark, messy_dir):
    existing_rows = pq.read_table(f"{messy_dir}/chartevents.parquet").to_pylist()
    existing_ids = {row["row_id"] for row in existing_rows}
    expected = {row["row_id"]: row | {"action": "kept"} for row in existing_rows}
    incoming = run_named_query(messy_dir, "csv_chartevents_load").sort_by(
        [("path", "ascending"), ("line_no", "ascending")]
    )
    for row in incoming.drop_columns(["path", "line_no"]).to_pylist():
        current_storetime = expected.get(row["row_id"], {}).get("storetime")
        if current_storetime is None or (
            row["storetime"] is not None and row["storetime"] >= current_storetime
        ):
            action = "updated" if row["row_id"] in existing_ids else "inserted"
            expected[row["row_id"]] = row | {"action": action}

    merged = loading.chartevents_merge(spark, messy_dir).toArrow().to_pylist()
    assert {row["action"] for row in merged} == {"kept", "updated", "inserted"}
    assert sorted(map(str, merged)) == sorted(map(str, expected.values()))


def test_merge_tolerates_reordering_replays_and_partial_writes(spark, tmp_path):
    header = "row_id,subject_id,storetime,value"
    files_a = {
        "a/chartevents": [
            header,
            f"1,1,{time_at(5)},a",
            f"2,1,{time_at(1)},a",
            f"3,1,{time_at(9)},a",
        ]
    }
    files_b = {"b/chartevents": [header, f"1,1,{time_at(5)},b", f"3,1,{time_at(8)},b"]}
    existing_rows = [
        {"row_id": n, "subject_id": 1, "storetime": time_at(5), "value": "old"}
        for n in (1, 2)
    ]
    data_dir = write_tables(tmp_path / "source", chartevents=existing_rows)
    delivery_a = write_tables(tmp_path / "a", csv_lines=to_line_rows(files_a))
    delivery_b = write_tables(tmp_path / "b", csv_lines=to_line_rows(files_b))

    def merge_deliveries(output_name, *deliveries):
        for delivery in deliveries:
            merged_df = loading.chartevents_merge(
                spark, data_dir, str(tmp_path / output_name), delivery
            )
        return merged_df

    in_order_df = merge_deliveries("one", delivery_a, delivery_b)
    assert rows_of(in_order_df, "row_id", "value", "action") == [
        (1, "b", "updated"),
        (2, "old", "kept"),
        (3, "a", "inserted"),
    ]
    partial_write_dir = tmp_path / "other" / "0000000001-changes"
    partial_write_dir.mkdir(parents=True)
    (partial_write_dir / "part-0.parquet").write_text("cut short")
    assert_same_rows(
        merge_deliveries("other", delivery_b, delivery_a, delivery_b), in_order_df
    )

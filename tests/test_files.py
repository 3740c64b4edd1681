"""Test that export and ingestion preserve text exactly, using synthetic edge-case values."""

import csv
import hashlib
import io
import json
import random
from collections import Counter
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from docketry.plans import deliveries, drills, export, rules
from docketry.runtime import create_small_df, task_count
from docketry.sources.csv_text import header_names, read_csv, write_csv
from docketry.sources.landing import CsvLandingZone, JsonLandingZone
from docketry.sources.tables import SOURCE_COLUMNS, MissingColumnsError
from tests.support import (
    apply_column_function,
    collect_row_counts,
    deliver,
    collect_rows,
)

_CSV_FRAGMENTS = [
    '"',
    '""',
    ",",
    "\n",
    "\\",
    '\\"',
    " ",
    "\t",
    "#",
    "NA",
    "null",
    "\\N",
    "é",
    "😀",
    "\0",
    "x",
]


def generate_edge_case_rows(seed: int, n_rows: int, n_columns: int = 3) -> list[tuple]:
    rng = random.Random(seed)
    cells = (
        "".join(rng.choices(_CSV_FRAGMENTS, k=rng.randrange(4)))
        for _ in range(n_rows * n_columns)
    )
    return [*zip(*[cells] * n_columns), ("",) * n_columns, ("x" * 120_000,) * n_columns]


def to_csv_text(rows, line_ends=("\n",)) -> str:
    buffer = io.StringIO()
    for index, row in enumerate(rows):
        csv.writer(buffer, lineterminator=line_ends[index % len(line_ends)]).writerow(
            row
        )
    return buffer.getvalue()


def read_csv_files(directory) -> list[list[list[str]]]:
    return [
        list(csv.reader(io.StringIO(path.read_bytes().decode())))
        for path in directory.glob("*.csv")
    ]


def fingerprint(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()[:16]


def read_landing_records(landing):
    return landing.records(landing.manifest(landing.deliveries()), landing.deliveries())


def test_csv_round_trips_through_spark_and_stdlib_readers(spark, tmp_path):
    rows = generate_edge_case_rows(1, 3000)
    write_csv(
        create_small_df(spark, rows, "a string, b string, c string"),
        str(tmp_path / "out"),
    )
    assert collect_row_counts(
        read_csv(spark, str(tmp_path / "out"), ["a", "b", "c"])
    ) == Counter(rows)
    files = read_csv_files(tmp_path / "out")
    assert Counter(tuple(record) for file in files for record in file[1:]) == Counter(
        rows
    )


@pytest.mark.parametrize(
    "line_ends", [["\n"], ["\r\n"], ["\n", "\r\n"], ["\r\n", "\n"]]
)
def test_csv_ingestion_preserves_values(spark, tmp_path, line_ends):
    rows = [("A", "b", "C"), *generate_edge_case_rows(2, 3000)]
    deliver(
        tmp_path,
        "in",
        "2025-01-31",
        {"f.csv": to_csv_text([rows[0], *rows], line_ends)},
    )
    records_df = read_landing_records(CsvLandingZone(spark, str(tmp_path / "in")))
    assert collect_row_counts(records_df.select("a", "b", "c")) == Counter(rows)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_large_csv_is_split_across_tasks(spark, tmp_path, line_end):
    rows = generate_edge_case_rows(4, 6000)
    large_csv = to_csv_text([('A\n"', "b", "c"), *rows], [line_end]).removesuffix(
        line_end
    )
    deliver(
        tmp_path, "in", "2025-01-31", {"large.csv": large_csv, "small.csv": "b\nonly\n"}
    )
    records_df = read_landing_records(
        CsvLandingZone(spark, str(tmp_path / "in"), piece_bytes=3000)
    )
    expected = [(*row, fingerprint(large_csv)) for row in rows]
    expected.append((None, "only", None, fingerprint("b\nonly\n")))
    assert collect_row_counts(
        records_df.select('A\n"', "b", "c", "_file_hash")
    ) == Counter(expected)
    assert (
        len(collect_row_counts(records_df.selectExpr("spark_partition_id()")))
        >= task_count(spark) // 2
    )


def test_ingestion_uses_per_file_headers_and_adds_lineage_columns(spark, tmp_path):
    files = {
        "one.csv": "A,b\n1,\n",
        "two 100%.csv": "c,B,_file_hash\r\n3,2,x\r\n\r\n",
        "_skip.csv": "A\n9\n",
    }
    deliver(tmp_path / "with space", "in", "20250131T060500.9-0300", files)
    records_df = read_landing_records(
        CsvLandingZone(spark, str(tmp_path / "with space" / "in"))
    )
    actual_df = records_df.select(
        "a", "b", "c", "_file_hash_", "_source_file", "_file_hash", "_ingested_at"
    )

    def get_expected_lineage(name):
        return name, fingerprint(files[name]), "2025-01-31T09:05:00+00:00"

    assert collect_row_counts(actual_df) == Counter(
        [
            ("1", "", None, None, *get_expected_lineage("one.csv")),
            (None, "2", "3", "x", *get_expected_lineage("two 100%.csv")),
        ]
    )


def test_long_header_is_accepted_and_malformed_header_error_names_file(spark, tmp_path):
    deliver(tmp_path, "in", "2025-01-31", {"long.csv": f"a,{'x' * 140_000}\n1,2\n"})
    landing = CsvLandingZone(spark, str(tmp_path / "in"))
    assert collect_rows(read_landing_records(landing).select("a")) == [("1",)]
    deliver(tmp_path, "in", "2025-01-31", {"open.csv": 'a,"b\n1,2\n'})
    with pytest.raises(ValueError, match="2025-01-31/open.csv"):
        read_landing_records(landing)


@pytest.mark.parametrize("piece_bytes", [4, 10_000])
def test_empty_lines_are_records_only_in_single_column_files(
    spark, tmp_path, piece_bytes
):
    files = {"one.csv": '_id\n\na\n\r\n"b\n\n"\n\n', "two.csv": "_id,x\nc,1\n\n"}
    deliver(tmp_path, "in", "2025-01-31", files)
    records_df = read_landing_records(
        CsvLandingZone(spark, str(tmp_path / "in"), piece_bytes)
    )
    assert sorted(collect_rows(records_df.select("_id"))) == list(
        zip(["", "", "", "a", "b\n\n", "c"])
    )


def test_long_non_ascii_file_name_is_preserved(spark, tmp_path):
    name = "decisões órgão " * 13 + "ção públ.csv"
    assert len(name.encode()) >= 249
    schema = "delivered_at timestamp_ntz, file_name string, file_text string"
    landing = CsvLandingZone(spark, str(tmp_path))
    landing.unpack(
        create_small_df(spark, [(datetime(2025, 1, 31), name, "a,b\n1,2\n")], schema)
    )
    assert collect_rows(read_landing_records(landing).select("a", "_source_file")) == [
        ("1", name)
    ]


def test_delivered_files_are_independent_of_input_partitioning(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(export, "_ROWS_PER_DELIVERED_FILE", 100)
    source_df = create_small_df(
        spark, generate_edge_case_rows(5, 300), "a string, b string, c string"
    )
    for day, df in enumerate([source_df, source_df.repartition(7)], start=1):
        export.deliver(df, str(tmp_path), datetime(2025, 1, day))
    first, second = (
        sorted(read_csv_files(path)) for path in (tmp_path / "decisions").iterdir()
    )
    assert first == second and len(first) == 4


def test_header_names_follow_csv_quoting(spark):
    headers = generate_edge_case_rows(3, 300)
    texts = [to_csv_text([header, header], ["\r\n"]) for header in headers]
    assert apply_column_function(spark, header_names, texts) == list(map(list, headers))


def test_json_values_are_read_as_strings_with_case_insensitive_keys(spark, tmp_path):
    records = [
        {"Area": " a ", "n": 12, "more": ["é", {"z": 1, "a": None}]},
        {"area": "", "n": None},
        {},
    ]
    deliver(
        tmp_path,
        "in",
        "2025-01-31",
        {"c.json": json.dumps({"rows": records, "other": [1]})},
    )
    actual_df = read_landing_records(
        JsonLandingZone(spark, str(tmp_path / "in"), "rows")
    ).select("area", "n", "more")
    assert collect_rows(actual_df) == [
        (" a ", "12", '["é", {"z": 1, "a": null}]'),
        ("", None, None),
        (None,) * 3,
    ]


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir", "empty_dir"])
def test_crosswalk_ingestion_matches_stdlib_json_parser(spark, request, caplog, tables):
    data_dir = request.getfixturevalue(tables)
    expected = []
    n_malformed = 0
    for file_id, _, _, text in collect_rows(
        pq.read_table(f"{data_dir}/crosswalk_files.parquet")
    ):
        try:
            records = json.loads(text)["camaras"]
            keys = {key for record in records for key in record}
        except (ValueError, TypeError):
            n_malformed += 1
            continue
        for record_no, record in enumerate(records, start=1):
            for key in keys:
                value = record.get(key)
                if not isinstance(value, str | None):
                    value = json.dumps(value, ensure_ascii=False)
                expected.append((file_id, record_no, key, value, fingerprint(text)))
    assert collect_row_counts(
        deliveries.ingest_crosswalk_files(spark, data_dir)
    ) == Counter(expected)
    assert caplog.text.count("chambers.json") == n_malformed


def test_unpack_is_idempotent_and_prevents_path_traversal(spark, tmp_path):
    files = [(datetime(2025, 1, 31), "../../out.csv", "é\r\n")]
    archive_df = create_small_df(
        spark, files, "delivered_at timestamp_ntz, file_name string, file_text string"
    )
    for _attempt in range(2):
        CsvLandingZone(spark, str(tmp_path / "in")).unpack(archive_df)
    [unpacked_path] = [path for path in tmp_path.rglob("*") if path.is_file()]
    assert (unpacked_path.parent, unpacked_path.read_bytes()) == (
        tmp_path / "in/20250131T000000",
        "é\r\n".encode(),
    )


def test_export_overwrites_previous_export_and_excludes_pii(spark, odd_dir, tmp_path):
    extract_path = f"{odd_dir}/court_extract.parquet"
    (tmp_path / "notes.txt").write_text("not the export's to remove")
    for batch in (export.OLDEST_BATCH, export.FULL_BATCH):
        export.export_batch(spark, extract_path, str(tmp_path), batch)
    files = read_csv_files(tmp_path / "decisions")
    assert {tuple(file[0]) for file in files} == {SOURCE_COLUMNS}
    assert sum(len(file) - 1 for file in files) == pq.read_table(extract_path).num_rows
    assert "MADE-UP NAME" not in str(files)
    assert (tmp_path / "notes.txt").exists()


def test_export_does_not_overwrite_directory_with_unrelated_files(
    spark, odd_dir, tmp_path
):
    deliver(tmp_path, "decisions", "2025-01-31", {"export.csv": "_id\n"})
    with pytest.raises(FileExistsError):
        export.export_batch(spark, f"{odd_dir}/court_extract.parquet", str(tmp_path), 2)
    assert (tmp_path / "decisions/2025-01-31/export.csv").exists()


def test_export_reports_all_missing_columns_before_writing(spark, tmp_path):
    extract_path = tmp_path / "extract.parquet"
    pq.write_table(
        pa.table({name.upper(): ["x"] for name in SOURCE_COLUMNS[:-2]}), extract_path
    )
    with pytest.raises(MissingColumnsError, match="columns: dthrmov, dthrpubl$"):
        export.export_batch(
            spark, str(extract_path), str(tmp_path / "out"), export.FULL_BATCH
        )
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir", "empty_dir"])
def test_injected_defects_have_exact_counts_and_preserve_other_values(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    source_by_id = {
        row["_id"]: row
        for row in pq.read_table(f"{data_dir}/court_extract.parquet").to_pylist()
    }
    exported_rows = export.export_with_defects(spark, data_dir).toArrow().to_pylist()
    assert sorted(row["_id"] for row in exported_rows) == sorted(source_by_id)
    for flag, flag_value, rows_per_defect in [
        ("noised", True, 100),
        ("blanked", True, 200),
        ("n_copies", 2, 200),
    ]:
        assert sum(row[flag] == flag_value for row in exported_rows) == max(
            bool(source_by_id), len(source_by_id) // rows_per_defect
        )
    for row in exported_rows:
        expected = source_by_id[row["_id"]]
        if row["noised"] and expected["classe"] is not None:
            expected["classe"] = f"  {expected['classe'].lower()} "
        if row["blanked"]:
            expected["dthrmov"] = ""
        for name in SOURCE_COLUMNS:
            assert row[name] == ("" if expected[name] is None else str(expected[name]))


def test_each_defect_can_be_injected_independently(spark, medium_dir):
    source_counts = collect_row_counts(export.read_extract(spark, medium_dir))
    n_rows = source_counts.total()
    assert (
        collect_row_counts(drills.extract_with_copies(spark, medium_dir))
        - source_counts
    ).total() == n_rows // 200
    noisy = (
        collect_row_counts(drills.extract_with_noise(spark, medium_dir)) - source_counts
    )
    assert 0 < noisy.total() <= n_rows // 100 and all(
        row[4].startswith("  ") for row in noisy
    )
    blanked = (
        collect_row_counts(drills.extract_with_blanks(spark, medium_dir))
        - source_counts
    )
    assert 0 < blanked.total() <= n_rows // 200 and all(row[9] == "" for row in blanked)


def test_pipeline_handles_all_injected_defects(spark, medium_dir):
    n_rows = pq.read_table(f"{medium_dir}/court_extract.parquet").num_rows
    expected_counts = {
        "noised": n_rows // 100,
        "blanked": n_rows // 200,
        "copied": n_rows // 200,
    }
    assert collect_row_counts(drills.defect_drill(spark, medium_dir)) == Counter(
        (defect, count, count) for defect, count in expected_counts.items()
    )


@pytest.mark.parametrize(
    ("flaw", "defect"),
    [
        (lambda df: df.filter("decision_date IS NOT NULL"), "blanked"),
        (lambda df: df.union(df), "copied"),
    ],
    ids=["loses undated rows", "doubles rows"],
)
def test_defect_injection_detects_faulty_pipeline(spark, medium_dir, flaw, defect):
    scores_df = drills.score_defect_handling(
        export.read_extract(spark, medium_dir),
        rules.read_crosswalk(spark, medium_dir),
        treat=lambda raw_df, crosswalk_df: flaw(rules.treat(raw_df, crosswalk_df)),
    )
    [(_, n_injected, n_handled)] = collect_rows(
        scores_df.filter(scores_df.defect == defect)
    )
    assert n_handled == 0 < n_injected

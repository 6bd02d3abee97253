"""Tests for exports with varying headers and undeclared types. All files are synthetic, some deliberately malformed."""

import random
import re
from datetime import date
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter

from evenmark.jobs import JOBS
from evenmark.operators.type_inference import (
    find_type_mismatches,
    narrowest_type,
    profile_columns,
    with_inferred_types,
)
from evenmark.plans.exports.column_types import read_layout
from evenmark.sources.csv_layouts import read_exports
from evenmark.sources.raw_exports import RawExports
from evenmark.sources.stored import read_stored_table
from tests.helpers import (
    export_file,
    make_df,
    sort_rows,
    collect_sorted,
    stopped_before,
    write_table,
)

CELLS_BY_TYPE = {
    "boolean": ["T", " false ", "TRUE"],
    "integer": ["0", "-7", "+007", "9" * 18],
    "decimal": ["3.5", "-0.25", "9" * 19],
    "date": ["2024-02-29", "0001-01-01", "1582-10-10"],
    "text": [
        "t",
        "tRUE",
        "1e3",
        ".5",
        "３",
        "20\n",
        "2023-02-29",
        "0000-01-01",
        "2021-5-14",
        "2021-05-14 ok",
    ],
    "missing": ["", " ", "NA"],
}


def matches_type(cell: str, type_name: str) -> bool:
    if type_name == "date":
        try:
            return date.fromisoformat(cell).isoformat() == cell
        except ValueError:
            return False
    patterns = {
        "boolean": "T|F|TRUE|FALSE|[Tt]rue|[Ff]alse",
        "integer": "[-+]?[0-9]{1,18}",
        "text": "(?s).*",
    }
    return bool(re.fullmatch(patterns.get(type_name, r"[-+]?[0-9]+(\.[0-9]+)?"), cell))


def reference_column_profile(
    column: list[str],
) -> tuple[str, int, str | None, list[int]]:
    """Return the inferred type, non-missing count, closest narrower type and indices of values that do not match it."""
    type_names = ["boolean", "integer", "decimal", "date", "text"]
    values = {
        index: cell.strip(" ")
        for index, cell in enumerate(column)
        if cell.strip(" ") not in ("", "NA")
    }
    mismatches = {
        name: [
            index for index, value in values.items() if not matches_type(value, name)
        ]
        for name in type_names
    }
    inferred_type = next(name for name in type_names if not mismatches[name])
    partial_matches = (
        name
        for name in type_names[: type_names.index(inferred_type)]
        if len(mismatches[name]) < len(values)
    )
    near_type = min(
        partial_matches, key=lambda name: len(mismatches[name]), default=None
    )
    return inferred_type, len(values), near_type, mismatches.get(near_type, [])


@pytest.mark.parametrize("partitions", [1, 7])
def test_inferred_types_and_mismatches_match_reference_for_any_partitioning(
    spark, partitions
):
    rng = random.Random(1)
    type_mixes = (
        rng.sample(list(CELLS_BY_TYPE.values()), rng.randint(1, 3)) for _ in range(200)
    )
    columns = [
        [rng.choice(rng.choice(type_mix)) for _ in range(6)] for type_mix in type_mixes
    ]
    columns += [[cell] * 6 for cells in CELLS_BY_TYPE.values() for cell in cells]
    rows = [
        (1, record_no, list(fields)) for record_no, fields in enumerate(zip(*columns))
    ]
    records_df = make_df(
        spark, rows, "file_id long, record_no long, fields array<string>"
    ).repartition(partitions)
    profile_df = profile_columns(records_df, ["file_id"]).withColumn(
        "type", narrowest_type("fits")
    )

    reference = [
        (column_index, *reference_column_profile(column))
        for column_index, column in enumerate(columns)
    ]
    expected = [
        (*row, len(mismatches) or None, min(mismatches, default=None))
        for *row, mismatches in reference
        if row[2]
    ]
    assert (
        collect_sorted(
            profile_df,
            "place",
            "type",
            "filled",
            "near_type",
            "blockers",
            "first_blocked",
        )
        == expected
    )
    expected_mismatches = sort_rows(
        (column_index, record_no)
        for column_index, *_, mismatches in reference
        for record_no in mismatches
    )
    assert (
        collect_sorted(
            find_type_mismatches(records_df, profile_df, ["file_id"]),
            "place",
            "record_no",
        )
        == expected_mismatches
    )


def test_type_inference_scans_all_rows(spark):
    df = spark.range(5000).selectExpr(
        "id", "string(id) AS `a.b`", "IF(id = 4999, '0.5', ' 7 ') AS c", "'NA' AS d"
    )
    typed_df = with_inferred_types(df)
    assert typed_df.dtypes == [
        ("id", "bigint"),
        ("a.b", "bigint"),
        ("c", "double"),
        ("d", "boolean"),
    ]
    assert typed_df.first() == (0, 0, 7.0, None)


def test_archive_unions_first_record_per_candidate_into_one_schema(spark, tmp_path):
    prefix = "assignments_application_scoring_"
    old_csv = f"cas_id,assignment_application_scoring_score_0,{prefix}question_yes_score_0\n1,30,1\n1,45,0\n"
    new_csv = f"{prefix}question_interview_1_yes_0_no_score_0,{prefix}score_0,cas_id\n0,27.5,1\n"
    data_dir = write_table(
        tmp_path,
        "export_files",
        [export_file(1, old_csv), export_file(2, new_csv, cohort_id=2)],
    )
    assert collect_sorted(
        JOBS["export_review_archive"](spark, data_dir, data_dir), "cohort_id", "score"
    ) == [(1, 30), (2, 27.5)]
    typed_df = read_stored_table(spark, f"{data_dir}/typed_exports").drop("file_path")
    assert typed_df.dtypes[2:] == [
        (f"{prefix}score_0", "double"),
        ("vote_yes_score_0", "bigint"),
    ]
    assert collect_sorted(typed_df) == [(1, 1, 30, 1), (2, 1, 27.5, 0)]


def test_layout_schema_is_widened_to_fit_all_its_files(spark, tmp_path):
    header = "cas_id,score,seen,born,spare,file_id"
    texts = [
        f"{header}\n1,30,T,2001-02-03,,a\n2,31,false,NA,,b\n2,n/a,?,?,?,?\n",
        f'{header.upper()}\n3,28.5,F,2001-02-30,,1\n4," 7 ",,2002-01-01,,\n5,8,,TBD,,\n',
        "cas_id,born\n6,0001-01-01\n",
        "born,cas_id\n",
        "no,id\n1,2\n",
    ]
    files = [
        export_file(file_id, text, cohort_id=file_id)
        for file_id, text in enumerate(texts, start=1)
    ]
    data_dir = write_table(tmp_path, "export_files", files)
    job = JOBS["export_type_inference"]
    assert collect_sorted(
        job(spark, data_dir, data_dir).filter("column_name IN ('score', 'born')")
    ) == [
        (1, "born", 1, "date", "text", 1, None, None, None),
        (1, "score", 1, "integer", "decimal", 2, None, None, None),
        (2, "born", 1, "text", "text", 3, "date", 2, "2001-02-30"),
        (2, "score", 1, "decimal", "decimal", 3, "integer", 1, "28.5"),
        (3, "born", 3, "date", "date", 1, None, None, None),
        (4, "born", 4, "boolean", "boolean", 0, None, None, None),
    ]
    assert len(list(tmp_path.glob("raw_exports/*/cohort_id=*/*/*.csv"))) == 5
    assert collect_sorted(
        read_stored_table(spark, f"{data_dir}/blocking_cells"),
        "file_id",
        "cas_id",
        "column_name",
        "text",
    ) == [
        (2, 3, "born", "2001-02-30"),
        (2, 3, "score", "28.5"),
        (2, 5, "born", "TBD"),
    ]
    assert collect_sorted(
        read_stored_table(spark, f"{data_dir}/typing_unreadable_files"), "header_fault"
    ) == [("no_id_column",)]
    assert collect_sorted(
        read_stored_table(spark, f"{data_dir}/typing_rejected_records"),
        "record_no",
        "status",
    ) == [(3, "duplicate")]

    write_table(tmp_path, "export_files", files[3:])
    with stopped_before("layout_schemas"):
        job(spark, data_dir, data_dir)
    first_layout_df = read_layout(spark, data_dir, 1)
    assert (
        " ".join(dtype for _, dtype in first_layout_df.dtypes)
        == "bigint bigint double boolean string boolean string"
    )
    assert collect_sorted(first_layout_df.filter("cas_id IN (1, 4)")) == [
        (1, 1, 30.0, True, "2001-02-03", None, "a"),
        (2, 4, 7.0, None, "2002-01-01", None, None),
    ]
    assert (
        collect_sorted(read_layout(spark, data_dir, 3)) == [(3, 6, date(1, 1, 1))]
        and read_layout(spark, data_dir, 4).isEmpty()
    )
    with pytest.raises(KeyError):
        read_layout(spark, data_dir, 2)


def test_layouts_do_not_require_one_write_each(spark, tmp_path):
    data_dir = write_table(
        tmp_path,
        "export_files",
        [export_file(n, f"cas_id,own_{n}\n7,{n}.5") for n in range(40)],
    )
    with patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=DataFrameWriter.parquet
    ) as write_spy:
        JOBS["export_type_inference"](spark, data_dir, data_dir)
    assert write_spy.call_count < 20
    assert len(list(tmp_path.glob("layout_records/*/layout_id=*"))) == 40
    assert read_layout(spark, data_dir, 39).first().asDict() == {
        "file_id": 39,
        "cas_id": 7,
        "own_39": 39.5,
    }


def test_layout_with_multiple_part_files_matches_spark_casts(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("evenmark.plans.exports.column_types.PART_CELLS", 500)
    edge_case_decimals = [
        "+1.5",
        "-0.0",
        "9" * 400,
        f"0.{'0' * 400}1",
        "0.1234567890123456789012345",
    ]
    value_pools = [
        [*cells, *CELLS_BY_TYPE["missing"]]
        for cells in {
            **CELLS_BY_TYPE,
            "decimal": CELLS_BY_TYPE["decimal"] + edge_case_decimals,
        }.values()
    ]
    column_names = ["cas_id", *CELLS_BY_TYPE]
    records = [
        (str(n), *(pool[n % len(pool)] for pool in value_pools)) for n in range(400)
    ]
    text = "\n".join(
        ",".join(f'"{cell}"' for cell in record) for record in [column_names, *records]
    )
    data_dir = write_table(tmp_path, "export_files", [export_file(1, text)])
    JOBS["export_type_inference"](spark, data_dir, data_dir)

    stored_df = read_layout(spark, data_dir, 1).drop("file_id")
    expected_df = with_inferred_types(
        make_df(spark, records, ", ".join(f"`{name}` string" for name in column_names))
    )
    assert stored_df.dtypes == expected_df.dtypes and collect_sorted(
        stored_df
    ) == collect_sorted(expected_df)
    assert len(stored_df.inputFiles()) > 1


def test_small_files_are_read_once_and_packed_into_few_partitions(spark, tmp_path):
    (partition_dir := tmp_path / "kind=application" / "cohort_id=1").mkdir(parents=True)
    num_files = 100 * spark.sparkContext.defaultParallelism
    original_conf = spark.conf.getAll
    for n in range(num_files):
        (partition_dir / f"{n}.csv").write_text(f"cas_id\n{n}")
    exports = RawExports(spark, str(tmp_path))
    (partition_dir / "0.csv").write_text("cas_id\nx")

    assert collect_sorted(exports.records(), "file_id", "cas_id") == [
        (n, n) for n in range(num_files)
    ]
    assert exports.files.rdd.getNumPartitions() <= num_files / 50
    assert spark.conf.getAll == original_conf


def test_folder_load_does_not_store_header_per_record(spark, tmp_path):
    files = [
        export_file(1, "cas_id,gpa,note\n1,3.5,x\n2,high,NA\n2,again,y"),
        export_file(2, "gpa,cas_id\n"),
    ]
    data_dir = write_table(tmp_path, "export_files", files)
    with patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=DataFrameWriter.parquet
    ) as write_spy:
        profile_df = JOBS["export_folder_load"](spark, data_dir, data_dir)

    assert not any(
        {"header", "fields"} <= set(call.args[0]._df.columns)
        for call in write_spy.call_args_list
    )
    assert collect_sorted(profile_df.filter("column_name != 'cas_id'")) == [
        (1, "gpa", "double", 1, 1, 0, 3.5, 3.5, None),
        (1, "note", "string", 1, 0, 1, None, None, 1),
        (2, "gpa", "double", 0, 0, 0, None, None, None),
    ]
    assert collect_sorted(read_stored_table(spark, f"{data_dir}/unparsed_cells")) == [
        (1, 2, "gpa", "high")
    ]
    assert collect_sorted(
        read_stored_table(spark, f"{data_dir}/wide_exports/application")
    ) == [(1, 1, 3.5, "x"), (1, 2, None, None)]


def test_columns_beyond_max_columns_overflow_into_map(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("evenmark.plans.exports.folder_load.MAX_COLUMNS", 1)
    files = [
        export_file(1, "cas_id,rare,usual\n1,x,y"),
        export_file(2, "cas_id,usual\n2,z"),
    ]
    data_dir = write_table(tmp_path, "export_files", files)
    JOBS["export_folder_load"](spark, data_dir, data_dir)
    wide_df = read_stored_table(spark, f"{data_dir}/wide_exports/application")
    assert collect_sorted(wide_df) == [(1, 1, "y", {"rare": "x"}), (2, 2, "z", {})]


def test_read_exports_uses_one_scan_per_layout(spark, tmp_path):
    csv_templates = [
        "cas_id,a,b\n{0},x,y",
        '\N{BYTE ORDER MARK}CAS_ID ,"a",b\r\n{0},x,y\r\n',
    ]
    csv_templates += ["\nb,cas_id\ny,{0}", "cas_id,c\n{0},z"]
    for cohort_id in range(1000):
        (partition_dir := tmp_path / f"cohort_id={cohort_id}").mkdir()
        (partition_dir / "export [1].csv").write_bytes(
            csv_templates[cohort_id % 4].format(cohort_id + 5).encode()
        )
    with patch.object(
        DataFrameReader, "csv", autospec=True, side_effect=DataFrameReader.csv
    ) as read_spy:
        exports_df = read_exports(spark, str(tmp_path))

    assert sorted(len(call.args[1]) for call in read_spy.call_args_list) == [
        250,
        250,
        500,
    ]
    assert (
        exports_df._jdf.queryExecution().executedPlan().toString().count("FileScan")
        == 1
    )
    expected_cells = [
        ("x", "y", None),
        ("x", "y", None),
        (None, "y", None),
        (None, None, "z"),
    ]
    assert collect_sorted(exports_df) == [
        (cohort_id, cohort_id + 5, *expected_cells[cohort_id % 4])
        for cohort_id in range(1000)
    ]


def test_read_exports_skips_malformed_files_and_records(spark, tmp_path):
    texts = {
        "good": 'cas_id,"two\nlines",position\n1,x,y\n2,x\n-3,x,y\n',
        "clash": "cas_id,a-b,a_b\n4,x,y\n",
        "0": "",
    }
    (tmp_path / "in").mkdir()
    for name, text in texts.items():
        (tmp_path / "in" / f"{name}.csv").write_text(text)
    paths = {7: str(tmp_path / "in"), 8: str(tmp_path / "in" / "good.csv")}
    with pytest.warns(UserWarning, match="4 records"), pytest.warns(
        UserWarning, match="clash.csv.*repeated_column"
    ):
        exports_df = read_exports(spark, paths, rejects_dir=str(tmp_path / "rejects"))

    assert exports_df.columns == ["cohort_id", "cas_id", "two_lines", "position_"]
    assert collect_sorted(exports_df) == [(7, 1, "x", "y"), (8, 1, "x", "y")]
    rejected_df = read_stored_table(spark, str(tmp_path / "rejects")).filter(
        "cohort_id = 7"
    )
    assert collect_sorted(rejected_df, "cas_id", "reject_reason") == [
        ("-3", "bad_id"),
        ("2", "ragged"),
    ]

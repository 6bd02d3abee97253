"""Tests for stored tables, incremental loads and the shared checkpoint directory."""

import re
from datetime import datetime
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException

from evenmark import workspace
from evenmark.sources import stored
from evenmark.sources.arrivals import split_evenly, monthly, iter_pending_loads
from evenmark.sources.stored import GroupedTable, KeyedTable, StoredTable, SummedTable
from tests.helpers import make_df, collect_sorted


@pytest.fixture(params=[16, 2], ids=["merged when read", "folded in pairs"])
def folding(request, monkeypatch):
    monkeypatch.setattr(stored, "FOLDED_AT_ONCE", request.param)


def make_key_value_df(spark, *rows):
    return make_df(spark, list(rows), "k long, v long")


def test_loads_are_atomic_and_idempotent(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.add(0, make_key_value_df(spark, (1, 1)))
    with pytest.raises(PySparkException):
        table.add(1, spark.range(1).selectExpr("id AS k", "1 DIV id AS v"))

    reopened = StoredTable(spark, str(tmp_path))
    assert (reopened.last_load, collect_sorted(reopened.read())) == (0, [(1, 1)])
    for load_number in (1, 1, 0):
        reopened.add(load_number, make_key_value_df(spark, (2, 2)))
    assert collect_sorted(reopened.read()) == [(1, 1), (2, 2)]
    assert collect_sorted(reopened.read(after=0)) == [(2, 2)]


def test_upsert_and_additive_tables_merge_by_key(spark, tmp_path, folding):
    latest_table = KeyedTable(spark, f"{tmp_path}/newest", ["k"])
    max_table = KeyedTable(spark, f"{tmp_path}/highest", ["k"], order=["v"])
    sum_table = SummedTable(spark, f"{tmp_path}/summed", ["k"])
    for load_number, rows in enumerate(
        [[(1, 5), (2, 1)], [(1, 3)], [(2, 2)], [(1, 4)]]
    ):
        for table in (latest_table, max_table, sum_table):
            table.add(load_number, make_key_value_df(spark, *rows))
    assert collect_sorted(latest_table.read()) == [(1, 4), (2, 2)]
    assert collect_sorted(max_table.read()) == [(1, 5), (2, 2)]
    assert collect_sorted(
        sum_table.read(touching=make_key_value_df(spark, (1, 0)).select("k"))
    ) == [(1, 12)]


def test_group_can_be_overwritten_with_no_rows(spark, tmp_path, folding):
    table = GroupedTable(spark, str(tmp_path), ["k"])
    loads = [
        ([1, 2, 3], [(1, 1), (1, 2), (2, 1), (3, 1)]),
        ([1], [(1, 9)]),
        ([2], []),
        ([], []),
    ]
    for load_number, (keys, rows) in enumerate(loads):
        table.replace(
            load_number,
            make_key_value_df(spark, *((key, load_number) for key in keys)),
            make_key_value_df(spark, *rows),
        )
    assert collect_sorted(table.read()) == [(1, 9), (3, 1)]
    assert collect_sorted(table.groups()) == [(1, 1), (2, 2), (3, 0)]


def test_compaction_deletes_only_superseded_loads_from_current_run(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored, "FOLDED_AT_ONCE", 2)
    StoredTable(spark, str(tmp_path)).add(0, make_key_value_df(spark, (0, 0)))
    table = StoredTable(spark, str(tmp_path))
    for load_number in range(1, 5):
        table.add(load_number, make_key_value_df(spark, (load_number, 0)))
    retained_loads = sorted(
        folder.name.split("=")[1].split("_folds")[0] for folder in tmp_path.iterdir()
    )
    assert retained_loads == [
        "0_from_0",
        "1_from_0",
        "2_from_2",
        "3_from_0",
        "4_from_4",
    ]
    table.add(5, make_key_value_df(spark, (5, 0)))
    retained_loads = sorted(
        folder.name.split("=")[1].split("_folds")[0] for folder in tmp_path.iterdir()
    )
    assert retained_loads == ["0_from_0", "3_from_0", "4_from_4", "5_from_4"]
    assert collect_sorted(table.read(), "k") == [
        (load_number,) for load_number in range(6)
    ]


def test_key_lookup_prunes_other_buckets(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["k"], bucket_by="k")
    table.add(0, make_key_value_df(spark))
    assert collect_sorted(stored.read_stored_table(spark, str(tmp_path))) == []
    table.add(1, make_key_value_df(spark, (None, 1), *((key, 1) for key in range(50))))

    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "7")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    reopened = KeyedTable(session, str(tmp_path), ["k"], bucket_by="k")
    reopened.add(2, make_key_value_df(session, *((key, 2) for key in range(0, 50, 2))))
    for key, value in [(None, 1), (11, 1), (12, 2)]:
        result_df = reopened.read(
            touching=make_key_value_df(session, (key, 0)).select("k")
        )
        assert collect_sorted(result_df) == [(key, value)]
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert (
        re.search(r"PartitionFilters: \[[^]]*_bucket#\d+ = \d", plan)
        and "GreaterThanOrEqual(k,12)" in plan
    )


def test_republishing_supersedes_previous_version_without_deleting_it(spark, tmp_path):
    first_version_df = stored.publish(make_key_value_df(spark, (1, 1)), str(tmp_path))
    stored.publish(make_key_value_df(spark, (2, 2)), str(tmp_path))
    assert (
        collect_sorted(first_version_df),
        collect_sorted(stored.read_stored_table(spark, str(tmp_path))),
    ) == ([(1, 1)], [(2, 2)])


def test_loads_cover_every_row_once_and_resume(either, tmp_path):
    timestamps = [
        datetime(2025, 1, 31, 23, 59, 59, 999999),
        datetime(2025, 2, 1),
        *[datetime(2025, 3, 9, 2, 30)] * 2,
    ]

    def get_ids_by_load(
        arrival_times, ledger_name, split_strategy, last_completed_load
    ):
        df = make_df(
            either, enumerate(arrival_times), "id int, received_at timestamp_ntz"
        )
        loads = iter_pending_loads(
            df, "id", f"{tmp_path}/{ledger_name}", split_strategy, last_completed_load
        )
        return {
            load.number: [row_id for (row_id,) in collect_sorted(load.rows, "id")]
            for load in loads
        }

    assert get_ids_by_load(timestamps, "even", split_evenly(2), None) == {
        0: [0, 1],
        1: [2, 3],
    }
    assert get_ids_by_load(timestamps, "months", monthly, None) == {
        0: [0],
        1: [1],
        2: [2, 3],
    }
    assert get_ids_by_load(timestamps, "months", split_evenly(2), 2) == {}
    assert get_ids_by_load(
        [*timestamps, timestamps[3], timestamps[1]], "months", monthly, 0
    ) == {1: [1], 2: [2, 3], 3: [5], 4: [4]}


def test_release_tables_deletes_only_workspace_tables(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/given")
    external_df = spark.read.parquet(f"{tmp_path}/given")
    workspace_df = workspace.tabled(spark.range(3))
    files = [df.inputFiles()[0] for df in (external_df, workspace_df)]
    workspace.release_tables(external_df, workspace_df)
    assert [workspace.exists(spark, file) for file in files] == [True, False]


def test_materialize_step_deletes_its_intermediate_tables(spark):
    input_df = workspace.tabled(spark.range(3))
    intermediate_files = []

    def step(df):
        intermediate_df = workspace.tabled(df.filter("id > 0"))
        intermediate_files.extend(intermediate_df.inputFiles())
        return intermediate_df.union(df)

    assert (
        workspace.materialize_step(step, input_df).count() == 5
        and input_df.count() == 3
    )
    assert intermediate_files and not any(
        workspace.exists(spark, file) for file in intermediate_files
    )


def test_intermediate_results_are_written_to_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(workspace.CHECKPOINT_SETTING)
    assert checkpoint_dir in workspace.tabled(spark.range(3)).inputFiles()[0]
    checkpointed_df = workspace.checkpoint_to_shared_dir(spark.range(3))
    assert checkpointed_df.count() == 3 and list(Path(checkpoint_dir).glob("*/rdd-*"))


def test_cluster_requires_shared_checkpoint_dir():
    session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(session)

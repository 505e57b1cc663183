from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import assert_true, col, least, lit

from martwright.storage.scratch import (
    SHARED_FOLDER_SETTING,
    materialize,
    materialize_bucketed,
    get_shared_folder,
    temporary_tables,
)
from martwright.storage.warehouse import Warehouse
from tests.support import values


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path))


def ids(df):
    return sorted(values(df, "id"))


def test_replaced_table_is_visible_to_new_reader(spark, warehouse):
    warehouse.replace("t", spark.range(5))
    warehouse.replace("t", spark.range(2))
    assert ids(Warehouse(spark, warehouse.root.path).read("t")) == [0, 1]


def test_snapshot_is_unchanged_when_table_is_overwritten_from_itself(spark, warehouse):
    warehouse.replace("t", spark.range(3))
    snapshot = warehouse.snapshot()
    warehouse.replace("t", snapshot.read("t").filter("id > 1"))
    assert (ids(snapshot.read("t")), ids(warehouse.read("t"))) == ([0, 1, 2], [2])


def test_transaction_is_invisible_until_committed(spark, warehouse):
    with warehouse.change() as txn:
        txn.replace("t", spark.range(2))
        assert ids(txn.read("t")) == [0, 1]
        with pytest.raises(LookupError, match="no complete table t"):
            warehouse.read("t")
    assert "t" in warehouse.snapshot()


def test_failed_transaction_rolls_back_rows_metadata_and_files(
    spark, warehouse, tmp_path
):
    warehouse.replace("good", spark.range(1))
    files_before = set(tmp_path.rglob("*.parquet"))
    failing_df = spark.range(100).filter(assert_true(col("id") < 99).isNull())
    with pytest.raises(Exception, match="is not true"), warehouse.change() as txn:
        txn.notes["done"] = True
        txn.replace_all({"good": spark.range(9), "bad": failing_df})
    assert (list(warehouse.snapshot()), warehouse.snapshot().notes) == (["good"], {})
    assert ids(warehouse.read("good")) == [0]
    assert set((tmp_path / "good").rglob("*.parquet")) == files_before


def test_concurrent_write_conflict_fails_later_commit(spark, warehouse):
    with pytest.raises(FileExistsError), warehouse.change() as stale_txn:
        stale_txn.replace("t", spark.range(1))
        Warehouse(spark, warehouse.root.path).replace("t", spark.range(2))
    assert ids(warehouse.read("t")) == [0, 1]


def test_append_accumulates_rows_and_enforces_schema(spark, warehouse):
    with warehouse.change() as txn:
        txn.append("t", spark.range(2))
        txn.append("t", spark.range(1))
        with pytest.raises(ValueError, match="other"):
            txn.append("t", spark.range(1).toDF("other"))
    assert ids(warehouse.read("t")) == [0, 0, 1]


@pytest.mark.parametrize("parts", [3, 12])
def test_merge_rewrites_only_affected_partitions(spark, warehouse, parts):
    partition_expr = col("id") % parts
    with warehouse.change() as first_txn:
        first_txn.merge("t", spark.range(24), partition_expr, DataFrame.distinct)
    with warehouse.change() as second_txn:
        affected_partitions = second_txn.merge(
            "t", spark.range(13, 26, 12), partition_expr, DataFrame.distinct
        )
    assert affected_partitions == ["1"]
    assert ids(warehouse.read("t")) == [*range(24), 25]
    assert set(first_txn.folders("t")) - set(second_txn.folders("t")) == set(
        first_txn.folders("t", ["1"])
    )


def test_rejects_writes_with_mismatched_partitioning(spark, warehouse):
    warehouse.replace("whole", spark.range(2))
    with pytest.raises(ValueError, match="other parts"), warehouse.change() as txn:
        txn.merge("whole", spark.range(2), col("id"), DataFrame.distinct)
    with pytest.raises(ValueError, match="other parts"), warehouse.change() as txn:
        txn.replace_parts("parted", spark.range(2), col("id"))
        txn.append("parted", spark.range(2))


def test_merge_splits_skewed_partition_across_tasks(spark, warehouse, as_on_a_cluster):
    with warehouse.change() as txn:
        txn.merge(
            "t", spark.range(4_000), least(col("id"), lit(11)), DataFrame.distinct
        )
    assert len(txn.read("t", ["11"]).inputFiles()) == 8
    assert len(txn.read("t", ["0"]).inputFiles()) == 1


def test_expire_deletes_only_superseded_writes_from_current_run(
    spark, warehouse, tmp_path
):
    warehouse.replace("whole", spark.range(1))
    with warehouse.change() as old_txn:
        old_txn.replace_parts("parted", spark.range(2), col("id"))
    with warehouse.change() as new_txn:
        new_txn.replace("whole", spark.range(2))
        new_txn.replace_parts("parted", spark.range(1), col("id"))
    previous_run_dir = tmp_path / "whole" / "write=rows-earlier"
    unmanaged_dir = tmp_path / "whole" / "notes"
    previous_run_dir.mkdir()
    unmanaged_dir.mkdir()

    manifest_v1, manifest_v2 = (
        f"{tmp_path}/_manifests/{version:012d}.json" for version in (1, 2)
    )
    assert warehouse.expire(kept_versions=2) == [manifest_v1]
    superseded_paths = [
        manifest_v2,
        *old_txn.folders("parted", ["0"]),
        *old_txn.folders("whole"),
    ]
    assert set(warehouse.superseded()) == {*superseded_paths, str(previous_run_dir)}
    assert (warehouse.expire(), warehouse.expire()) == (superseded_paths, [])
    assert not any(Path(path).exists() for path in superseded_paths)
    assert previous_run_dir.exists() and unmanaged_dir.exists()
    assert ids(warehouse.read("whole")) == ids(warehouse.read("parted")) == [0, 1]


def test_draft_is_retained_but_invisible_until_published(spark, warehouse):
    warehouse.replace("t", spark.range(1))
    with warehouse.change(draft=True) as txn:
        txn.replace("t", spark.range(2))
    warehouse.expire()
    assert (ids(warehouse.read("t")), ids(warehouse.draft()["t"])) == ([0], [0, 1])
    warehouse.publish_draft()
    assert ids(warehouse.read("t")) == [0, 1] and not warehouse.draft()


def test_temporary_tables_deletes_intermediates_but_keeps_result(spark):
    with temporary_tables():
        intermediate_df = materialize_bucketed(spark.range(3), "step", "id")
        result_df = materialize(intermediate_df, "result", outlive_block=True)
    assert not any(
        Path(urlsplit(file).path).exists() for file in intermediate_df.inputFiles()
    )
    assert ids(result_df) == [0, 1, 2]


def test_register_views_exposes_tables_to_sql(spark, warehouse):
    warehouse.replace("numbers", spark.range(4))
    warehouse.create("nothing", spark.range(0).schema)
    warehouse.snapshot().register_views()
    count_query = (
        "select (select count(*) from numbers), (select count(*) from nothing)"
    )
    assert spark.sql(count_query).first() == (4, 0)


def test_scratch_tables_are_written_to_shared_folder(spark):
    (file,) = materialize(spark.range(3, numPartitions=1), "numbers").inputFiles()
    assert spark.conf.get(SHARED_FOLDER_SETTING) in file


@pytest.mark.parametrize("master", ["yarn", "k8s://cluster", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_folder(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))

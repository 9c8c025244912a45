"""Test session configuration, the shared folder and materialisation of intermediate results."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from pricetrail import session
from pricetrail.session import SHARED_FOLDER_SETTING, materialise
from pricetrail.sources.inputs import read_table


def make_fake_cluster_session(conf, master="yarn"):
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def get_input_dir(df):
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_cluster_requires_shared_folder_setting():
    assert (
        session.get_shared_folder(
            make_fake_cluster_session({SHARED_FOLDER_SETTING: "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        session.get_shared_folder(make_fake_cluster_session({}))


def test_is_local_mode_matches_only_local_masters():
    local_masters = ["local", "local[*,2]", "local-cluster[2,1,1024]"]
    remote_masters = ["yarn", "spark://localhost:7077"]
    assert [
        master
        for master in local_masters + remote_masters
        if session.is_local_mode(make_fake_cluster_session({}, master))
    ] == local_masters


def test_materialise_writes_to_shared_folder(spark):
    assert get_input_dir(materialise(spark.range(3))).is_relative_to(
        urlparse(session.get_shared_folder(spark)).path
    )


def test_temporary_results_cleans_up_only_results_created_in_scope(spark):
    existing_dir = get_input_dir(materialise(spark.range(3)))
    with session.temporary_results(spark):
        temp_dirs = session.run_concurrently(
            spark, *[lambda: get_input_dir(materialise(spark.range(3)))] * 2
        )
        assert all(path.exists() for path in temp_dirs)
    assert existing_dir.exists() and not any(path.exists() for path in temp_dirs)


def test_iteration_materialiser_keeps_only_latest_result(spark):
    materialise_iteration = session.make_iteration_materialiser("pass")
    first_dir = get_input_dir(first_df := materialise_iteration(spark.range(3)))
    assert (
        materialise_iteration(first_df.filter("id > 0")).count() == 2
        and not first_dir.exists()
    )


def test_read_table_does_not_modify_session_config(spark, odd_data):
    new_session = spark.newSession()
    original_conf = new_session.conf.getAll
    read_table(new_session, odd_data, "search_config").count()
    assert new_session.conf.getAll == original_conf


def test_apply_job_settings_preserves_user_overrides(spark, configure):
    configure("spark.sql.adaptive.skewJoin.skewedPartitionFactor", 9)
    assert (
        session.apply_job_settings(spark).conf.get(
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor"
        )
        == "9"
    )


def test_ensure_parallelism_repartitions_only_inputs_with_few_partitions(spark):
    partitioned_df = spark.range(
        100, numPartitions=3 * spark.sparkContext.defaultParallelism
    )
    assert session.ensure_parallelism(partitioned_df) is partitioned_df
    assert (
        session.ensure_parallelism(partitioned_df.coalesce(1)).rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )


def test_single_row_group_file_is_repartitioned_regardless_of_split_count(
    spark, configure, tmp_path
):
    spark.range(50_000, numPartitions=1).write.parquet(str(tmp_path / "table"))
    configure("spark.sql.files.openCostInBytes", 0)
    df = spark.read.parquet(str(tmp_path / "table"))
    parallelism = spark.sparkContext.defaultParallelism
    assert df.rdd.getNumPartitions() >= parallelism
    assert (
        session.ensure_parallelism(df).select(F.spark_partition_id()).distinct().count()
        == parallelism
    )

"""Tests that staging tables are cleaned up on scope exit without affecting other tables."""

from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pytest
from pyspark.sql import functions as F

from tests.support import SimulatedCrash, collect_sorted_tuples, read_parquet_output
from trialsync.cli import main
from trialsync.operators.parallel import run_in_parallel
from trialsync.sources.tables import stream_table
from trialsync.storage.files import write_table
from trialsync.storage.workspace import (
    resolve_output_folder,
    scratch_space,
    get_shared_folder,
    stage,
    stage_steps,
)
from trialsync.streaming.runner import run_foreach_batch


@pytest.fixture
def tables(spark, configure, tmp_path):
    """Configure a per-test shared folder and yield a function that counts its tables."""
    get_shared_folder(spark)
    configure({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"})
    original_checkpoint_dir = spark.conf.get("spark.checkpoint.dir", "")
    spark.conf.set("spark.checkpoint.dir", str(tmp_path / "shared"))
    yield lambda: len(list(tmp_path.glob("shared/*")))
    spark.conf.set("spark.checkpoint.dir", original_checkpoint_dir)


def test_scope_cleans_up_only_its_own_staging_tables(spark, tables):
    df = spark.range(1, numPartitions=1)
    unscoped_df = stage(df)
    with scratch_space():
        outer_df = stage(df)
        with scratch_space():
            output_df = write_table(
                stage(outer_df),
                resolve_output_folder(spark, f"{get_shared_folder(spark)}/own"),
            )
            assert tables() == 4
        assert (tables(), collect_sorted_tuples(outer_df)) == (3, [(0,)])
    assert (tables(), collect_sorted_tuples(unscoped_df.union(output_df))) == (
        2,
        [(0,), (0,)],
    )


def test_scope_cleans_up_staging_tables_on_failure(spark, tables):
    with pytest.raises(SimulatedCrash), scratch_space():
        stage(spark.range(1, numPartitions=1))
        raise SimulatedCrash
    assert tables() == 0


def test_scope_includes_parallel_steps_but_not_unrelated_threads(spark, tables):
    step = partial(stage, spark.range(1, numPartitions=1))
    with ThreadPoolExecutor(1) as unrelated_pool:
        unrelated_pool.submit(int).result()
        with scratch_space():
            run_in_parallel(spark, [step, step])
            unrelated_df = unrelated_pool.submit(step).result()
            assert tables() == 3
    assert (tables(), collect_sorted_tuples(unrelated_df)) == (1, [(0,)])


def test_task_closure_referencing_stage_is_serializable(spark):
    def pass_through(batches):
        yield from batches if callable(stage) else ()

    with scratch_space():
        assert (
            spark.range(1, numPartitions=1).mapInArrow(pass_through, "id long").count()
            == 1
        )


def test_stage_steps_retains_only_input_and_final_result(spark, tables):
    input_df = stage(spark.range(2, numPartitions=1))
    table_counts = []

    def double_ids(df):
        table_counts.append(tables())
        return stage(df).withColumn("id", F.col("id") * 2)

    assert collect_sorted_tuples(stage_steps(input_df, [double_ids] * 3)) == [
        (0,),
        (8,),
    ]
    assert (table_counts, tables(), collect_sorted_tuples(input_df)) == (
        [1, 2, 2],
        2,
        [(0,), (1,)],
    )


def test_stream_cleans_up_staging_tables_after_each_micro_batch(
    spark, source, output, tables
):
    for line_id in range(3):
        source.add("sync_log", [{"line_id": line_id}])
    batch_stats = []

    def process_batch(batch_df, _batch_id):
        batch_stats.append((stage(batch_df).count(), tables()))

    run_foreach_batch(
        stream_table(spark, source.path, "sync_log", 1), output, process_batch
    )
    assert (
        [table_count for row_count, table_count in batch_stats if row_count],
        tables(),
    ) == ([1, 1, 1], 0)


def test_cli_writes_result_and_cleans_up_staging_tables(output, tables):
    def report(spark, source):
        """Return a staged row."""
        return stage(spark.range(1, numPartitions=1))

    main(["report", "--source", "unused", "--output", output], {"report": report})
    assert (read_parquet_output(f"{output}/results/report"), tables()) == (
        [{"id": 0}],
        0,
    )

"""Scalability tests that check query plans, skew handling and broadcast limits on small datasets."""

import re

import pytest
from pyspark.sql.functions import col, count, lit, spark_partition_id, udf

from farehouse import runtime
from farehouse.analytics import queries as analytics
from farehouse.definitions import load_sql_definition
from farehouse.operators.joins import salted_join
from farehouse.operators.rules import Rule
from farehouse.operators.running import running_totals
from farehouse.plans import queries as plans
from farehouse.plans.validate import validate_batch
from farehouse.runs import Policy, Run
from farehouse.schemas import STAGING
from farehouse.sources import deliveries
from tests.support import (
    assert_same_rows,
    make_df,
    make_record,
    run_sql,
    values,
    write_csv,
)


def get_final_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def largest_partition_fraction(df):
    partition_sizes = values(
        df.groupBy(spark_partition_id()).agg(count(df.columns[-1]).alias("rows")),
        "rows",
    )
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture
def shuffling_spark(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    return session


def test_kpi_prunes_columns_and_partially_aggregates_before_single_shuffle(
    spark, awkward_dir
):
    plan = get_final_plan(analytics.kpi_top_routes(spark, awkward_dir))
    assert (
        "ReadSchema: struct<source_iata:string,destination_iata:string,total_fare_bdt:decimal(12,2)>"
        in plan
    )
    assert re.findall(r"TakeOrderedAndProject|Exchange|partial_sum", plan) == [
        "TakeOrderedAndProject",
        "Exchange",
        "partial_sum",
    ]


def test_split_indexing_does_not_sort_before_shuffle(spark, inbox, monkeypatch):
    indexes = []
    index_splits = deliveries._index_splits
    monkeypatch.setattr(
        deliveries,
        "_index_splits",
        lambda lines: indexes.append(index_splits(lines)) or indexes[-1],
    )
    deliveries.scan_csv(spark, write_csv(inbox / "a.csv", [make_record()]))
    pre_shuffle_plan = get_final_plan(indexes[0]).rpartition("Exchange")[2]
    assert "FileScan text" in pre_shuffle_plan
    assert "Sort" not in pre_shuffle_plan


def test_validation_evaluates_each_valid_row_once(spark, warehouse):
    evaluation_count = spark.sparkContext.accumulator(0)
    counting_udf = udf(lambda key: evaluation_count.add(1) or False, "boolean")
    warehouse.staging.append(
        make_df(spark, STAGING, [make_record(id=key) for key in range(10)]), "counted"
    )
    validate_batch(
        warehouse,
        Run(
            "counted", policy=Policy(rules=lambda: [Rule("Never", counting_udf("id"))])
        ),
    )
    assert evaluation_count.value == 10


def test_running_totals_distribute_skewed_group_across_partitions(shuffling_spark):
    skewed_df = shuffling_spark.range(32_000).withColumn("group", col("id") < 0)
    assert (
        largest_partition_fraction(
            running_totals(skewed_df, {"total": lit(1)}, ["id"], ["group"])
        )
        < 0.2
    )


def test_salted_join_distributes_hot_key_across_partitions(shuffling_spark):
    legs_df = shuffling_spark.range(200).withColumn("hub", col("id") < 0)
    joined_df = salted_join(
        legs_df, legs_df.withColumnRenamed("id", "onward"), ["hub"], salt_by="id"
    )
    assert joined_df.count() == 200 * 200
    assert largest_partition_fraction(joined_df) < 0.25


def test_broadcast_join_falls_back_to_skew_join_above_size_limit(
    shuffling_spark, monkeypatch
):
    shuffling_spark.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    shuffling_spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_df = shuffling_spark.range(30_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )
    counts_df = skewed_df.groupBy("key").count()

    assert "BroadcastHashJoin" in get_final_plan(
        skewed_df.join(runtime.broadcast_if_small(counts_df), "key")
    )
    monkeypatch.setattr(runtime, "BROADCAST_LIMIT_BYTES", 100_000)
    assert "SortMergeJoin(skew=true)" in get_final_plan(
        skewed_df.join(runtime.broadcast_if_small(counts_df), "key")
    )


@pytest.mark.parametrize(
    "query",
    [
        plans.etl_gate_each_file,
        plans.remove_reloaded_facts,
        analytics.fare_outliers,
        analytics.cheapest_network_paths,
    ],
)
def test_results_match_sql_definition_when_broadcast_is_disabled(
    strained_spark, awkward_dir, monkeypatch, query
):
    monkeypatch.setattr(runtime, "BROADCAST_LIMIT_BYTES", -1)
    assert_same_rows(
        query(strained_spark, awkward_dir).toArrow(),
        run_sql(awkward_dir, load_sql_definition(query)),
    )


def test_scratch_paths_are_unique_and_under_configured_directory(spark):
    base_dir = spark.conf.get(
        "spark.checkpoint.dir", None
    ) or runtime.get_shared_folder(spark)
    first_path, second_path = (runtime.scratch_path(spark, "trial") for _ in range(2))
    assert first_path != second_path
    assert base_dir.rstrip("/") in first_path

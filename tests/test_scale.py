"""Scalability tests for skew handling, bounded window partitions and scan pruning."""

import random
import re
from contextlib import contextmanager
from itertools import pairwise

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.builders import create_cleaned_df, create_landed_df, make_payment
from tests.compare import assert_rows_equal, assert_tables_equal
from tillwatch.operators.components import find_connected_components
from tillwatch.operators.ingestion import with_lateness
from tillwatch.operators.joins import lookup_join, salted_lookup_join, bloom_semi_join
from tillwatch.operators.ordering import aggregate_preceding, number_rows, rows_before
from tillwatch.operators.rings import find_device_rings
from tillwatch.operators.velocity import (
    with_arrival_velocity,
    with_device_velocity,
    with_velocity,
)
from tillwatch.plans import fraud, metrics, quality, training
from tillwatch.sources.landing import create_small_df

# Simulate large inputs: disable auto-broadcast and partition coalescing, and lower the skew threshold to a few KB.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}
NUM_ROWS = 60_000


@contextmanager
def settings(spark, values):
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in values:
            spark.conf.unset(key)


def max_partition_fraction(df):
    arrow_table = df.withColumn("task", F.spark_partition_id()).toArrow()
    return arrow_table["task"].to_pandas().value_counts(normalize=True).max()


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("hot_key", [None, 7])
def test_lookup_join_splits_hot_key_when_joining_group_counts(spark, hot_key):
    key = F.when(F.col("id") % 3 == 0, hot_key).otherwise(F.col("id"))
    df = spark.range(NUM_ROWS, numPartitions=16).select(
        key.alias("key"), F.xxhash64("id").alias("payload")
    )
    with settings(spark, LARGE_SCALE_CONF):
        assert (
            max_partition_fraction(lookup_join(df, df.groupBy("key").count(), ["key"]))
            < 0.15
        )


def test_salting_splits_hot_key_without_adaptive_execution(spark):
    df = spark.range(3 * NUM_ROWS).withColumn(
        "key", F.when(F.col("id") % 3 > 0, F.col("id"))
    )
    key_counts = df.groupBy("key").count()
    with settings(spark, {**LARGE_SCALE_CONF, "spark.sql.adaptive.enabled": "false"}):
        salted = salted_lookup_join(df, key_counts, "key", size="count", salt_by="id")
        assert max_partition_fraction(salted) < 0.25
        totals = salted.groupBy("count").agg(F.count_distinct("id"), F.count("*"))
        assert_rows_equal(
            totals, [(NUM_ROWS, NUM_ROWS, NUM_ROWS), (1, 2 * NUM_ROWS, 2 * NUM_ROWS)]
        )


@pytest.mark.parametrize(
    "operator",
    [with_velocity, with_device_velocity, with_arrival_velocity, with_lateness],
)
def test_hot_user_and_duplicates_do_not_skew_partitions(spark, operator):
    event_id = F.when(F.col("id") % 3 == 1, 1).otherwise(F.col("id"))
    payments = spark.range(NUM_ROWS, numPartitions=16).select(
        F.xxhash64("id").alias("record_id"),
        F.when(F.col("id") % 3 == 0, 0).otherwise(event_id).alias("user_id"),
        (event_id % 50).cast("string").alias("device_id"),
        F.timestamp_seconds(event_id).alias("timestamp_parsed"),
        F.timestamp_seconds(event_id + event_id % 7).alias("received_at"),
    )
    with settings(spark, LARGE_SCALE_CONF):
        assert max_partition_fraction(operator(payments)) < 0.2


def test_arrival_velocity_sorts_narrow_rows_and_scales_partitions_with_row_count(
    spark, capsys
):
    payments = create_cleaned_df(spark, [make_payment(1)]).select(
        "user_id", "timestamp_parsed", "received_at"
    )
    for num_rows, expected_partitions in [(10_000_000, "200"), (60_000_000, "1200")]:
        plan = get_query_plan(with_arrival_velocity(payments, rows=num_rows), capsys)
        assert (
            re.findall(r"hashpartitioning\(.*block#\w+, (\d+)\)", plan)
            == [expected_partitions] * 2
        )
        assert max(map(int, re.findall(r"\) Sort\nInput \[(\d+)\]", plan))) < 30


def test_bloom_semi_join_keeps_all_matches_with_few_false_positives_and_no_shuffle(
    spark, capsys
):
    df = spark.range(NUM_ROWS).select(F.nullif(F.col("id"), F.lit(0)).alias("key"))
    filtered = bloom_semi_join(df, df.filter("key IS NULL OR key % 10 = 0"), ["key"])
    assert filtered.filter("key IS NULL OR key % 10 = 0").count() == NUM_ROWS // 10
    assert (
        filtered.count() < 1.01 * NUM_ROWS / 10
        and "SortMergeJoin" not in get_query_plan(filtered, capsys)
    )


def test_row_numbers_are_consecutive_across_range_partitions(spark):
    df = spark.range(3_000).selectExpr(
        "id", "IF(id % 10 = 0, id % 3, NULL) AS key", "id % 4 AS score"
    )
    order_by = [F.desc("score"), "id"]
    with settings(spark, LARGE_SCALE_CONF):
        row_number = F.row_number().over(Window.partitionBy("key").orderBy(*order_by))
        expected = df.withColumn("number", row_number.cast("long"))
        assert_tables_equal(number_rows(df, ["key"], order_by, "number"), expected)


def test_running_aggregates_carry_across_blocks(spark):
    df = spark.range(-300, 300).selectExpr(
        "id % 2 AS key", "id * 3 AS place", "hash(id) % 90 + id AS value"
    )
    expected = df.withColumn(
        "before", F.max("value").over(rows_before(["key"], "place"))
    )
    assert_tables_equal(
        aggregate_preceding(df, ["key"], "place", "value", F.max, F.greatest, [3, 4]),
        expected,
    )


def test_connected_components_span_partitions(spark):
    rng = random.Random(7)
    node_ids = rng.sample(range(-5_000, 5_000), 1_500)
    chain = node_ids[:900]
    star = node_ids[900:1_300]
    mesh = node_ids[1_300:]
    edges = [*pairwise(chain), *[(star[0], node) for node in star], *pairwise(mesh)]
    edges += [rng.sample(mesh, 2) for _ in range(300)]
    with settings(spark, LARGE_SCALE_CONF):
        roots = find_connected_components(
            create_small_df(
                spark, [{"a": a, "b": b} for a, b in edges], "a long, b long"
            )
        )
        assert_rows_equal(
            roots,
            [
                (node, min(component))
                for component in (chain, star, mesh)
                for node in component
                if node != min(component)
            ],
        )


def test_device_rings_are_transitive_and_ignore_missing_devices(spark):
    devices_by_user = {
        1: ["b", None],
        2: ["a", "b"],
        3: ["a"],
        4: [None, ""],
        5: ["", "A"],
        None: ["A", "a"],
    }
    user_device_pairs = [
        (user_id, device_id)
        for user_id in devices_by_user
        for device_id in devices_by_user[user_id]
    ]
    records = [
        make_payment(1, user_id=user_id, device_id=device_id, is_fraud=user_id == 3)
        for user_id, device_id in user_device_pairs
    ]
    expected = [(user_id, 1, 3, 2, 5, 1) for user_id in (1, 2, 3)] + [
        (4, 4, 1, 0, 2, 0),
        (5, 5, 1, 1, 2, 0),
    ]
    assert_rows_equal(find_device_rings(create_landed_df(spark, records)), expected)


def test_scans_use_column_pruning_and_predicate_pushdown(spark, tiny_data, capsys):
    plan = get_query_plan(metrics.payment_method_mix(spark, tiny_data), capsys)
    (read_schema,) = re.findall(r"ReadSchema: (.*)", plan)
    assert not {"device_id", "location", "record_id", "user_id"} & set(
        re.findall(r"(\w+):", read_schema)
    )
    assert "GreaterThan(amount,0.0)" in re.search(r"PushedFilters: (.*)", plan)[1]


def test_user_profile_scans_payments_twice_and_joins_after_aggregation(
    spark, tiny_data, capsys
):
    plan = get_query_plan(metrics.user_spending_profile(spark, tiny_data), capsys)
    assert plan.count("ReadSchema") == 2
    (join_keys,) = re.findall(r"Left keys \[\d+\]: \[(.*)\]", plan)
    assert re.fullmatch(r"user_id#\w+", join_keys)


@pytest.mark.parametrize("query", [fraud.device_velocity, training.training_features])
def test_historical_features_need_only_one_extra_scan(spark, tiny_data, capsys, query):
    df = query(spark, tiny_data)
    df.toArrow()
    df.explain()
    assert (
        capsys.readouterr().out.partition("== Initial Plan ==")[0].count("FileScan")
        == 2
    )


@pytest.mark.parametrize(
    "query", [metrics.gold_metrics, metrics.merchant_metrics, fraud.fraud_score]
)
def test_event_times_are_parsed_once_without_python_udfs(
    spark, tiny_data, capsys, query
):
    plan = get_query_plan(query(spark, tiny_data), capsys)
    assert plan.count("T00:00:00Z") == 1
    assert "Python" not in plan


@pytest.mark.parametrize(
    "query",
    [
        fraud.device_velocity,
        metrics.user_spending_profile,
        quality.offset_gap_audit,
        training.training_features,
    ],
)
def test_row_level_queries_avoid_cross_joins_and_single_partition_shuffles(
    spark, tiny_data, capsys, query
):
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition",
        get_query_plan(query(spark, tiny_data), capsys),
    )

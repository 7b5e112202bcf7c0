"""Tests for stored tables: schema evolution, compaction, upserts, restatement and health reports."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    Inbox,
    generate_dense_payments,
    create_cleaned_df,
    aware_utc_at,
    create_landed_df,
    make_message,
    make_payment,
)
from tests.compare import assert_rows_equal, assert_tables_equal
from tests.usage import stages_of
from tillwatch.jobs import medallion, metrics
from tillwatch.jobs.health import build_health_report
from tillwatch.operators.kpis import GOLD, compute_window_metrics
from tillwatch.operators.restatement import is_late_for_window
from tillwatch.operators.silver import clean_payments
from tillwatch.plans import lake as lake_plans
from tillwatch.plans.inputs import read_payment_history
from tillwatch.sources import files, merge
from tillwatch.sources.compaction import compact, list_active_files
from tillwatch.sources.tables import Table
from tillwatch.streaming.sinks import append_stream, finish

SECONDS_PER_DAY = 86_400
FIRST_LOAD = [
    make_payment(1, 0, transaction_id="moves"),
    make_payment(2, None, transaction_id="timed"),
    make_payment(3, None),
]
SECOND_LOAD = [
    make_payment(4, SECONDS_PER_DAY, transaction_id="moves"),
    make_payment(5, SECONDS_PER_DAY, transaction_id="moves", merchant=None),
    make_payment(6, SECONDS_PER_DAY, transaction_id="timed"),
    make_payment(7, SECONDS_PER_DAY, transaction_id="t3", amount=0.0),
]
EXPECTED_MERGED_ROWS = [
    (3, None, "Shop"),
    (5, date(2024, 2, 29), None),
    (6, date(2024, 2, 29), "Shop"),
]


def get_data_file_mtimes(table):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(table.path).glob(f"**/*.{table.format}")
    }


def read_merged_rows(spark, lake):
    """Read the merged table directly from Parquet, as an external reader would."""
    return spark.read.parquet(lake.current_versions.path).select(
        "record_id", "transaction_date", "merchant"
    )


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_schema_evolution_adds_columns_without_rewriting_files(
    spark, tmp_path, file_format
):
    table = Table(str(tmp_path), format=file_format)
    table.append(spark.range(1))
    mtimes_before = get_data_file_mtimes(table)
    table.append(spark.range(1, 2).withColumn("currency", F.lit("NOK")))
    assert mtimes_before.items() < get_data_file_mtimes(table).items()
    assert_rows_equal(table.read(spark), [(0, None), (1, "NOK")])
    with pytest.raises(ValueError, match="currency"):
        table.append(spark.range(1).withColumn("currency", F.lit(5)))


@pytest.mark.parametrize("left_behind", ["", '{"fields": [{"na'], ids=["empty", "half"])
def test_truncated_schema_file_is_ignored(spark, tmp_path, left_behind):
    table = Table(str(tmp_path))
    table.put_increment(spark.range(1), 0)
    (tmp_path / "_schema.json.000000001").write_text(left_behind)
    table.put_increment(spark.range(1, 2).withColumn("currency", F.lit("NOK")), 1)
    assert_rows_equal(table.read(spark), [(0, 0, None), (1, 1, "NOK")])


def test_mixed_date_inputs_produce_one_silver_file_per_date(spark, tmp_path, lake):
    inbox = Inbox(spark, tmp_path)
    for file_index in range(8):
        inbox.deliver(
            [make_payment(file_index, day * SECONDS_PER_DAY) for day in range(3)]
        )
    finish(medallion.stream_to_silver(inbox.stream(), lake))
    assert len(get_data_file_mtimes(lake.silver)) == 3


def test_compaction_preserves_rows_without_affecting_streaming_writer_or_reader(
    spark, tmp_path, lake, monkeypatch
):
    inbox = Inbox(spark, tmp_path)
    downstream_table = lake.table("copy")

    def ingest(*records):
        finish(medallion.stream_to_silver(inbox.deliver(records).stream(), lake))
        finish(append_stream(lake.silver.stream(spark), downstream_table))

    def count_files_per_date():
        return (
            list_active_files(spark, lake.silver)
            .groupBy(F.day("transaction_date"))
            .count()
        )

    def fail_write(*_):
        raise OSError("made-up failure after the merged files were written")

    ingest(make_payment(1), make_payment(2, None), make_payment(3, SECONDS_PER_DAY))
    ingest(make_payment(4), make_payment(5, None))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
        patch.setattr(files, "write_note", fail_write)
        compact(spark, lake.silver)
    assert_rows_equal(count_files_per_date(), [(28, 2), (29, 1), (None, 2)])
    compact(spark, lake.silver)
    ingest(make_payment(6))
    assert_rows_equal(count_files_per_date(), [(28, 2), (29, 1), (None, 1)])

    mtimes_before = get_data_file_mtimes(lake.silver)
    compact(spark, lake.silver)
    assert (
        mtimes_before.items() < get_data_file_mtimes(lake.silver).items()
        and len(get_data_file_mtimes(lake.silver)) == len(mtimes_before) + 1
    )
    assert_rows_equal(count_files_per_date(), [(28, 1), (29, 1), (None, 1)])
    assert_tables_equal(
        lake.silver.read(spark),
        downstream_table.read(spark).select(*lake.silver.read(spark).columns),
    )
    assert downstream_table.read(spark).count() == 6


def test_compaction_respects_target_size_and_is_invalidated_by_partition_overwrite(
    spark, tmp_path
):
    table = Table(str(tmp_path), ("shop",))
    table.append(spark.range(6_000, numPartitions=6).withColumn("shop", F.lit("a b:é")))
    total_bytes = list_active_files(spark, table).agg(F.sum("bytes")).first()[0]
    compact(spark, table, target_bytes=total_bytes // 2 + 1)
    assert (
        list_active_files(spark, table).count() == 2
        and table.read(spark).count() == 6_000
    )
    table.overwrite_partitions(spark.range(1).withColumn("shop", F.lit("a b:é")))
    assert_rows_equal(table.read(spark), [(0, "a b:é")])


def test_compaction_report_covers_all_clean_payments(spark, tiny_data):
    report_df = lake_plans.lake_compaction(spark, tiny_data)
    expected = read_payment_history(spark, tiny_data).groupBy("transaction_date")
    expected = expected.agg(
        F.count("*"), F.count_distinct("transaction_id"), F.sum("amount")
    )
    assert_rows_equal(report_df.select(*report_df.columns[:4]), expected.collect())
    report_rows = report_df.collect()
    assert all(
        row.files_after == min(row.files_before, row.rows_before, 1)
        for row in report_rows
    )
    assert max(row.files_before for row in report_rows) > 1


def test_append_preserves_columns_of_externally_written_table(spark, tmp_path):
    spark.range(1).withColumn("currency", F.lit("NOK")).write.mode("append").parquet(
        str(tmp_path)
    )
    Table(str(tmp_path)).append(spark.range(1, 2))
    assert_rows_equal(Table(str(tmp_path)).read(spark), [(0, "NOK"), (1, None)])


def test_empty_partitioned_table_is_readable(spark, lake):
    lake.silver.overwrite(create_cleaned_df(spark, []))
    assert_tables_equal(lake.silver.read(spark), create_cleaned_df(spark, []))


def test_overwrite_rejects_externally_written_directory(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "theirs"))
    with pytest.raises(FileExistsError):
        Table(str(tmp_path / "theirs")).overwrite(spark.range(1))
    assert spark.read.parquet(str(tmp_path / "theirs")).count() == 3


def test_failed_overwrite_can_be_retried(spark, tmp_path):
    table = Table(str(tmp_path / "table"))
    with pytest.raises(Exception, match="made-up failure"):
        table.overwrite(
            spark.range(1).select(
                F.raise_error("made-up failure").cast("int").alias("id")
            )
        )
    Path(table.path, "part-left-behind.parquet").touch()
    table.overwrite(spark.range(1))
    assert_rows_equal(table.read(spark), [(0,)])
    assert [path.name for path in tmp_path.iterdir()] == ["table"]


def test_mixing_streaming_and_batch_appends_is_rejected(spark, tmp_path, lake):
    inbox = Inbox(spark, tmp_path).deliver([make_payment(1)])
    stream_table = lake.table("a")
    batch_table = lake.table("b")
    finish(append_stream(inbox.stream(), stream_table))
    batch_table.append(create_landed_df(spark, [make_payment(1)]))
    with pytest.raises(ValueError, match="stream"):
        stream_table.append(create_landed_df(spark, [make_payment(2)]))
    with pytest.raises(ValueError, match="batch job"):
        append_stream(inbox.stream(), batch_table)


@pytest.mark.parametrize(
    "loads",
    [(FIRST_LOAD, SECOND_LOAD), (SECOND_LOAD, FIRST_LOAD)],
    ids=["in order", "reversed"],
)
def test_upsert_is_order_independent_and_idempotent(spark, lake, loads):
    for load in loads:
        medallion.upsert_payments(create_landed_df(spark, load), lake)
    assert_rows_equal(read_merged_rows(spark, lake), EXPECTED_MERGED_ROWS)
    mtimes_before = get_data_file_mtimes(lake.current_versions)
    medallion.upsert_payments(create_landed_df(spark, loads[-1]), lake)
    assert get_data_file_mtimes(lake.current_versions) == mtimes_before


@pytest.mark.parametrize("step", ["append", "overwrite", "overwrite_partitions"])
def test_upsert_can_be_retried_after_failure_at_any_step(
    spark, lake, monkeypatch, step
):
    medallion.upsert_payments(create_landed_df(spark, FIRST_LOAD), lake)
    original_write = getattr(Table, step)

    def write_and_fail(table, df):
        original_write(table, df)
        raise OSError("made-up failure")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
        patch.setattr(Table, step, write_and_fail)
        medallion.upsert_payments(create_landed_df(spark, SECOND_LOAD), lake)
    medallion.upsert_payments(create_landed_df(spark, SECOND_LOAD), lake)
    assert_rows_equal(read_merged_rows(spark, lake), EXPECTED_MERGED_ROWS)


@pytest.mark.parametrize("broadcast_rows", [1_000, 0])
def test_upsert_does_not_shuffle_unchanged_rows(
    spark, lake, monkeypatch, broadcast_rows
):
    def create_versioned_df(ids_df, version):
        return ids_df.selectExpr(
            "id",
            f"{version} AS version",
            "md5(string(id)) AS payload",
            "int(id % 3) AS day",
        )

    monkeypatch.setattr(merge, "MAX_BROADCAST_ROWS", broadcast_rows, raising=False)
    table = lake.table("current", "day", clustered=True)
    merge.upsert(
        table, create_versioned_df(spark.range(30_000), 1), ["id"], ["version"]
    )
    with stages_of(spark) as stages:
        merge.upsert(
            table, create_versioned_df(spark.range(-2, 6), 2), ["id"], ["version"]
        )
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 300
    assert_rows_equal(
        table.read(spark).groupBy("version").count(), [(1, 29_994), (2, 8)]
    )


def test_restated_gold_matches_full_recomputation(spark, lake):
    late_records = [
        make_payment(900, second, received=second + 1_201, merchant=None)
        for second in (5, 650, 3 * SECONDS_PER_DAY)
    ]
    payments_df = create_cleaned_df(
        spark,
        [
            *generate_dense_payments(200, seed=3),
            *late_records,
            make_payment(999, -SECONDS_PER_DAY),
        ],
    )
    gold_table = lake.metrics(GOLD.name)
    metrics.rebuild_metrics(payments_df.filter(~is_late_for_window()), GOLD, lake)
    unaffected_files = {
        path for path in get_data_file_mtimes(gold_table) if "2024-02-27" in str(path)
    }

    # This deliberately corrupt file makes the restatement fail if it scans unaffected date partitions.
    corrupt_file = next(iter(unaffected_files)).with_name("part-broken.parquet")
    corrupt_file.write_text("not Parquet")
    changes_df = metrics.restate_gold(payments_df, lake)
    corrupt_file.unlink()
    assert_rows_equal(
        changes_df.select("action").distinct(), [("insert",), ("update",)]
    )
    assert_tables_equal(
        metrics.read_metrics(spark, GOLD, lake),
        compute_window_metrics(payments_df, GOLD),
    )
    restated_mtimes = get_data_file_mtimes(gold_table)
    assert unaffected_files and unaffected_files <= restated_mtimes.keys()
    metrics.restate_gold(payments_df, lake)
    assert get_data_file_mtimes(gold_table) == restated_mtimes


def test_restatement_adds_dropped_late_payments_to_streamed_gold(spark, tmp_path, lake):
    inbox = Inbox(spark, tmp_path)
    on_time_records = [
        make_payment(1, 0, merchant=None),
        make_payment(2, 1),
        make_payment(3, 1_200),
    ]
    late_records = [make_payment(4, 5, 1_300, merchant=None)]
    for batch in (on_time_records, late_records):
        finish(
            metrics.publish_metrics(
                clean_payments(inbox.deliver(batch).stream()), GOLD, lake
            )
        )
    metrics.restate_gold(create_cleaned_df(spark, on_time_records + late_records), lake)
    assert_rows_equal(
        metrics.read_metrics(spark, GOLD, lake).select("merchant", "total_amount"),
        [(None, 40), ("Shop", 20)],
    )


def test_health_report_shows_missing_and_stale_tables(spark, tmp_path, lake):
    records = [
        make_message(0, make_payment(1, -SECONDS_PER_DAY)),
        make_message(1, make_payment(2, amount=-5.0)),
    ]
    finish(
        medallion.stream_to_bronze(
            Inbox(spark, tmp_path, "txn_messages").deliver(records).stream(), lake
        )
    )
    finish(medallion.stream_to_silver(lake.bronze.stream(spark), lake))
    report_df = build_health_report(
        create_landed_df(spark, records, "txn_messages"), lake, now=aware_utc_at(60)
    )
    assert_rows_equal(
        report_df.select(
            "table_name",
            "transactions",
            "dropped",
            "total_amount",
            "is_present",
            "is_fresh",
        ),
        [
            ("bronze", 2, 0, 15.0, True, True),
            ("silver", 1, 1, 20.0, True, False),
            ("gold", None, None, None, False, False),
            ("fraud_detection", None, None, None, False, False),
        ],
    )

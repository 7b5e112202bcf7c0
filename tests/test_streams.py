"""Tests for streaming jobs across micro-batches, restarts, failures and late data."""

import random
from dataclasses import replace
from datetime import datetime
from itertools import groupby

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.builders import (
    Inbox,
    naive_utc_at,
    generate_dense_payments,
    create_cleaned_df,
    aware_utc_at,
    create_landed_df,
    make_message,
    make_payment,
)
from tests.by_hand import counts_on_arrival
from tests.compare import assert_rows_equal, assert_tables_equal, collect_sorted_rows
from tests.usage import stages_of
from tillwatch.jobs import fraud, medallion, metrics
from tillwatch.operators import kpis
from tillwatch.operators.silver import clean_payments
from tillwatch.sources.lake import Lake
from tillwatch.sources.workspace import checkpoint_rows
from tillwatch.streaming import windows
from tillwatch.streaming.memory import BatchArchive, BatchState
from tillwatch.streaming.sinks import append_stream, finish
from tillwatch.streaming.velocity import ArrivalTimeVelocityCounter
from tillwatch.streaming.windows import stream_closed_windows

SECONDS_PER_DAY = 86_400


def test_medallion_resumes_evolves_schema_and_drops_late_rows_only_from_gold(
    spark, tmp_path, lake
):
    inbox = Inbox(spark, tmp_path, "txn_messages")
    tables = (lake.bronze, lake.silver, lake.metrics("gold"))
    inbox.deliver(
        [
            make_message(0, make_payment(1, 0)),
            make_message(1, "{"),
            make_message(2, make_payment(2, 1_200)),
        ]
    )
    finish(*medallion.run_medallion(inbox.stream(), lake))
    rows_before = [collect_sorted_rows(table.read(spark)) for table in tables]
    finish(*medallion.run_medallion(inbox.stream(), lake))
    assert [collect_sorted_rows(table.read(spark)) for table in tables] == rows_before

    inbox.deliver(
        [
            make_message(9, make_payment(3, 5, currency="NOK")),
            make_message(10, make_payment(4, 2_400)),
        ]
    )
    extended_gold = kpis.GOLD.with_metrics(
        spread=kpis.DerivedMetric("max_amount - min_amount")
    )
    finish(
        *medallion.run_medallion(
            inbox.stream(),
            lake,
            extra_fields={"currency": "string"},
            gold=extended_gold,
        )
    )
    bronze_df, silver_df, gold_df = (table.read(spark) for table in tables)
    assert_rows_equal(bronze_df.select("msg_offset"), [(0,), (1,), (2,), (9,), (10,)])
    assert_rows_equal(
        silver_df.select("transaction_id", "currency"),
        [("t1", None), ("t2", None), ("t3", "NOK"), ("t4", None)],
    )
    assert_rows_equal(
        gold_df.select("window_start", "transaction_count", "spread"),
        [(naive_utc_at(0), 1, None), (naive_utc_at(1_200), 1, 0.0)],
    )


def test_medallion_layers_run_concurrently_from_empty_source(spark, tmp_path, lake):
    inbox = Inbox(spark, tmp_path, "txn_messages")
    queries = medallion.run_medallion(inbox.stream(), lake, every="200 milliseconds")
    try:
        inbox.deliver(
            [
                make_message(0, make_payment(1, 0)),
                make_message(1, make_payment(2, 1_200)),
            ]
        )
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    assert_rows_equal(
        metrics.read_metrics(spark, kpis.GOLD, lake).select("window_start", "country"),
        [(naive_utc_at(0), "Norway")],
    )


def test_silver_processes_backlog_in_bounded_micro_batches(spark, tmp_path, lake):
    inbox = (
        Inbox(spark, tmp_path)
        .deliver([make_payment(1)])
        .deliver([make_payment(1), make_payment(2, None)])
        .deliver([make_payment(3)])
    )
    query = medallion.stream_to_silver(inbox.stream(max_files=1), lake)
    finish(query)
    assert len(query.recentProgress) == 3
    assert_rows_equal(
        lake.silver.read(spark).select("transaction_id"),
        [("t1",), ("t1",), ("t2",), ("t3",)],
    )


@pytest.mark.parametrize(
    "table", [kpis.MERCHANT, kpis.HOURLY], ids=lambda table: table.name
)
def test_streamed_windows_match_closed_batch_windows(spark, tmp_path, lake, table):
    records = sorted(
        generate_dense_payments(300, seed=1, span=15_000),
        key=lambda record: record["timestamp"] or "",
    )
    inbox = Inbox(spark, tmp_path)
    for batch in (records[:130], [*records[130:], make_payment(999, 15_300)]):
        finish(
            metrics.publish_metrics(
                clean_payments(inbox.deliver(batch).stream()), table, lake
            )
        )
    is_closed = F.col("window_end") <= aware_utc_at(15_300 - 60 * table.wait_minutes)
    expected_df = kpis.compute_window_metrics(
        create_cleaned_df(spark, records), table
    ).filter(is_closed)
    assert_tables_equal(metrics.read_metrics(spark, table, lake), expected_df)


@pytest.mark.parametrize(
    "table", [kpis.GOLD, kpis.HOURLY], ids=lambda table: table.name
)
def test_state_rows_per_group_do_not_grow_with_cardinality(
    spark, tmp_path, lake, table
):
    inbox = Inbox(spark, tmp_path)
    target = lake.table("metrics")
    num_buckets = 3
    records = [
        make_payment(i, i % 60, user_id=i % 1_500, device_id=f"d{i}")
        for i in range(2_000)
    ]
    finish(
        append_stream(
            stream_closed_windows(
                clean_payments(inbox.deliver(records).stream()), table, num_buckets
            ),
            target,
        )
    )
    assert (
        spark.read.format("statestore").load(target.checkpoint, operatorId=1).count()
        == num_buckets
    )
    inbox.deliver([make_payment(-1, SECONDS_PER_DAY)])
    finish(
        append_stream(
            stream_closed_windows(clean_payments(inbox.stream()), table, num_buckets),
            target,
        )
    )
    assert_tables_equal(
        target.read(spark),
        kpis.compute_window_metrics(create_cleaned_df(spark, records), table),
    )


def test_kpi_streams_retain_only_open_window_payments_after_backlog(
    spark, tmp_path, lake
):
    records = [
        *generate_dense_payments(300, seed=5),
        make_payment(998, timestamp="1969-12-31T23:59:59.5"),
    ]
    inbox = Inbox(spark, tmp_path).deliver(
        [*records, make_payment(999, SECONDS_PER_DAY)]
    )
    finish(*(queries := metrics.publish_kpis(clean_payments(inbox.stream()), lake)))
    for table, query in zip(kpis.KPI_TABLES, queries, strict=True):
        assert not any(progress.stateOperators for progress in query.recentProgress)
        state_df = (
            BatchState(f"{lake.metrics(table.name).checkpoint}/open")
            .after(0)
            .read(spark)
        )
        assert_rows_equal(
            state_df.select("timestamp_parsed"), [(naive_utc_at(SECONDS_PER_DAY),)]
        )
        assert_tables_equal(
            metrics.read_metrics(spark, table, lake),
            kpis.compute_window_metrics(create_cleaned_df(spark, records), table),
        )


def test_stream_resumes_from_existing_keyed_state(spark, tmp_path, lake):
    inbox = Inbox(spark, tmp_path)
    for table, seconds in [
        (replace(kpis.HOURLY, keyed_state=True), [0]),
        (kpis.HOURLY, [1, SECONDS_PER_DAY]),
    ]:
        inbox.deliver([make_payment(second, second) for second in seconds])
        finish(metrics.publish_metrics(clean_payments(inbox.stream()), table, lake))
    hourly_df = metrics.read_metrics(spark, kpis.HOURLY, lake)
    assert_rows_equal(
        hourly_df.select("window_start", "total_transactions"), [(naive_utc_at(0), 2)]
    )


def test_pre_epoch_windows_are_published_from_rocksdb_state(spark, tmp_path, lake):
    timestamps = ["1969-12-31T23:59:59.5", "1700-01-01T00:01:00", "1970-01-01T00:20:00"]
    inbox = Inbox(spark, tmp_path).deliver(
        [make_payment(i, timestamp=timestamp) for i, timestamp in enumerate(timestamps)]
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
    finish(
        query := metrics.publish_metrics(
            clean_payments(inbox.stream()), kpis.GOLD, lake
        )
    )
    window_starts_df = metrics.read_metrics(spark, kpis.GOLD, lake).select(
        "window_start"
    )
    assert_rows_equal(
        window_starts_df, [(datetime(1969, 12, 31, 23, 50),), (datetime(1700, 1, 1),)]
    )
    assert "rocksdb" in query.lastProgress.json


def test_new_aggregate_is_rejected_for_existing_table_and_backfills_new_table(
    spark, tmp_path, lake
):
    inbox = Inbox(spark, tmp_path).deliver([make_payment(1, 0), make_payment(2, 1_200)])
    finish(metrics.publish_metrics(clean_payments(inbox.stream()), kpis.GOLD, lake))
    extended_gold = kpis.GOLD.with_metrics(
        weekend_count=kpis.AggregateMetric("count_if(is_weekend)")
    )
    with pytest.raises(ValueError, match="new name"):
        metrics.publish_metrics(clean_payments(inbox.stream()), extended_gold, lake)
    assert "weekend_count" not in lake.metrics("gold").read(spark).columns
    finish(
        metrics.publish_metrics(
            clean_payments(inbox.stream()), replace(extended_gold, name="gold_2"), lake
        )
    )
    assert_rows_equal(
        lake.metrics("gold_2").read(spark).select("window_start", "weekend_count"),
        [(naive_utc_at(0), 0)],
    )


def test_sessions_extend_and_merge_across_restarts_and_are_published_once(
    spark, tmp_path, lake
):
    batches = [
        [
            make_payment(1, 0, merchant=None),
            make_payment(2, 2_000, device_id="d2"),
            make_payment(3, 0, user_id=2),
        ],
        [
            make_payment(4, 1_800),
            make_payment(5, 1_800.000001, user_id=2),
            make_payment(6, 3_800, merchant="Last", is_fraud=True),
        ],
        [make_payment(7, 10, user_id=2), make_payment(8, 6_200, user_id=None)],
    ]
    inbox = Inbox(spark, tmp_path)
    for batch in batches:
        finish(
            *metrics.publish_sessions(
                clean_payments(inbox.deliver(batch).stream()), lake
            )
        )
    assert_rows_equal(
        lake.sessions.read(spark).drop("session_date", "increment"),
        [
            (1, naive_utc_at(0), naive_utc_at(3_800), 4, 80.0, 1, 2, 2, None, "Last"),
            (2, naive_utc_at(0), naive_utc_at(0), 1, 20.0, 0, 1, 1, "Shop", "Shop"),
            (
                2,
                naive_utc_at(1_800.000001),
                naive_utc_at(1_800.000001),
                1,
                20.0,
                0,
                1,
                1,
                "Shop",
                "Shop",
            ),
        ],
    )


def test_sliding_windows_shuffle_each_payment_once_per_window_unless_oversized(
    spark, tmp_path, monkeypatch
):
    records = [
        make_payment(i, 7 * i, user_id=i % 900, device_id=f"d{i}", merchant=f"m{i % 3}")
        for i in range(2_000)
    ]
    payments_df = create_cleaned_df(
        spark, [*records, make_payment(-1, SECONDS_PER_DAY)]
    )
    closed_payments_df = create_cleaned_df(spark, records)

    def measure_shuffle_records_per_payment():
        closed_windows_df = windows.emit_closed_windows(
            payments_df, 0, kpis.MERCHANT, BatchState(str(tmp_path))
        )
        with stages_of(spark) as stages:
            closed_windows_df = checkpoint_rows(closed_windows_df)
        assert_tables_equal(
            closed_windows_df,
            kpis.compute_window_metrics(closed_payments_df, kpis.MERCHANT),
        )
        return sum(stage.shuffleWriteRecords() for stage in stages) / len(records)

    assert measure_shuffle_records_per_payment() == 3
    monkeypatch.setattr(windows, "MAX_GATHERED_ROWS", 100)
    assert measure_shuffle_records_per_payment() > 6


def test_late_payment_counts_only_in_open_sliding_windows(spark, tmp_path, lake):
    inbox = Inbox(spark, tmp_path)
    for seconds in ([None], [0, 1_200], [1], [SECONDS_PER_DAY]):
        inbox.deliver(
            [
                make_payment(record_id, second)
                for record_id, second in enumerate(seconds)
            ]
        )
    finish(
        metrics.publish_metrics(
            clean_payments(inbox.stream(max_files=1)), kpis.MERCHANT, lake
        )
    )
    counts_df = metrics.read_metrics(spark, kpis.MERCHANT, lake).select(
        "window_end", "total_transactions"
    )
    assert_rows_equal(
        counts_df,
        [
            (naive_utc_at(300), 1),
            (naive_utc_at(600), 2),
            (naive_utc_at(900), 2),
            (naive_utc_at(1_500), 1),
            (naive_utc_at(1_800), 1),
            (naive_utc_at(2_100), 1),
        ],
    )


def test_late_payments_count_only_while_window_is_open(spark, tmp_path, lake):
    inbox = Inbox(spark, tmp_path)
    for seconds in ([1_800, 0], [5, 700, 1_250, 2_400]):
        inbox.deliver([make_payment(second, second) for second in seconds])
        finish(
            metrics.publish_metrics(clean_payments(inbox.stream()), kpis.TOTALS, lake)
        )
    totals_df = metrics.read_metrics(spark, kpis.TOTALS, lake)
    assert_rows_equal(
        totals_df.select("window_start", "transaction_count"),
        [(naive_utc_at(0), 1), (naive_utc_at(1_200), 1)],
    )


def test_deduplication_keeps_first_valid_record_regardless_of_duplicate_delay(
    spark, tmp_path, lake
):
    inbox = Inbox(spark, tmp_path)
    first_batch = [
        make_payment(1, received=0, transaction_id="a", amount=-1.0),
        make_payment(4, received=5, transaction_id="a"),
        make_payment(3, received=5, transaction_id="a", merchant=None),
        make_payment(2, received=9, transaction_id="a"),
        *[make_payment(5, None)] * 2,
    ]
    for batch in (
        first_batch,
        [
            *first_batch,
            make_payment(6, received=400 * SECONDS_PER_DAY, transaction_id="a"),
            make_payment(7),
        ],
    ):
        finish(
            medallion.deduplicate_payment_stream(inbox.deliver(batch).stream(), lake)
        )
    assert_rows_equal(
        lake.first_copies.read(spark).select("record_id", "merchant"),
        [(3, None), (5, "Shop"), (7, "Shop")],
    )


def test_out_of_order_files_raise_and_deduplication_state_omits_payload(
    spark, tmp_path, lake
):
    later = make_payment(2, 9, transaction_id="a")
    earlier = make_payment(1, 0, transaction_id="a")
    inbox = Inbox(spark, tmp_path).deliver([later]).deliver([earlier])
    with pytest.raises(StreamingQueryException, match="payment a is out of order"):
        finish(medallion.deduplicate_payment_stream(inbox.stream(max_files=1), lake))
    with pytest.raises(StreamingQueryException, match="increment 1 is out of order"):
        finish(
            fraud.stream_velocity_flags(
                clean_payments(inbox.stream(max_files=1)), lake.table("flags")
            )
        )
    finish(
        medallion.deduplicate_payment_stream(inbox.stream(), lake, check_order=False)
    )
    assert_rows_equal(lake.first_copies.read(spark).select("record_id"), [(2,)])
    state_df = spark.read.format("statestore").load(lake.first_copies.checkpoint)
    assert_rows_equal(state_df.select("key.*", "value.*"), [("a", 2, naive_utc_at(0))])


def test_unordered_backlog_scored_in_micro_batches_matches_single_batch_after_failure(
    spark, tmp_path, lake
):
    records = generate_dense_payments(300, seed=4)
    random.Random(0).shuffle(records)
    inbox = Inbox(spark, tmp_path)
    reference_lake = Lake(str(tmp_path / "whole"))
    for offset in range(10):
        inbox.deliver(records[offset::10])
    finish(*fraud.score_stream(clean_payments(inbox.stream()), reference_lake))

    failing_filter = F.assert_true(
        ~F.input_file_name().endswith("0005.parquet"), "made-up failure"
    ).isNull()
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        fraud.score_stream(
            clean_payments(inbox.stream(max_files=1).filter(failing_filter)), lake
        )
    finish(*fraud.score_stream(clean_payments(inbox.stream(max_files=1)), lake))
    assert_tables_equal(
        *(
            output_lake.scored.read(spark).drop("processing_time")
            for output_lake in (lake, reference_lake)
        )
    )
    assert_tables_equal(lake.alerts.read(spark), reference_lake.alerts.read(spark))
    assert (
        lake.alerts.read(spark).select("alert_id").distinct().count()
        == lake.alerts.read(spark).count()
        > 0
    )


def test_running_stream_delays_scoring_for_late_payments(spark, tmp_path, lake):
    inbox = Inbox(spark, tmp_path).deliver([make_payment(9, 9, amount=6_000.0)])
    queries = fraud.score_stream(
        clean_payments(inbox.stream()), lake, every="100 milliseconds"
    )
    try:
        for batch in (
            [make_payment(second, second) for second in range(5)],
            [make_payment(10, 609)],
        ):
            queries[-1].processAllAvailable()
            assert lake.scored.read(spark).count() == 0
            inbox.deliver(batch)
            queries[0].processAllAvailable()
        queries[-1].processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    assert_rows_equal(
        lake.alerts.read(spark).select("transaction_id", "tx_count_30min"), [("t9", 6)]
    )
    finish(
        *fraud.score_stream(
            clean_payments(inbox.deliver([make_payment(11, 610)]).stream()), lake
        )
    )
    assert_rows_equal(
        lake.scored.read(spark).select("tx_count_30min"),
        [(count,) for count in range(1, 9)],
    )


def test_archive_file_count_grows_logarithmically_with_batch_count(spark, tmp_path):
    archive = BatchArchive(str(tmp_path))
    for batch_id in [*range(12), 11]:
        archive.add(
            spark.range(batch_id, batch_id + 1, numPartitions=1),
            batch_id,
            "id",
            keep=F.col("id") != 2,
        )
        assert (
            len(archive.before(spark, batch_id + 1).inputFiles())
            == (batch_id + 1).bit_count()
        )
    assert_rows_equal(
        archive.before(spark, 12),
        [(batch_id,) for batch_id in range(12) if batch_id != 2],
    )


def test_scoring_state_survives_restarts_and_batch_retry_is_idempotent(
    spark, tmp_path, lake
):
    midnight = SECONDS_PER_DAY // 2
    inbox = Inbox(spark, tmp_path).deliver(
        [make_payment(i, midnight - 10, user_id=None) for i in range(5)]
    )
    finish(*fraud.score_stream(clean_payments(inbox.stream()), lake))

    def send_and_fail(alerts_df, batch_id):
        lake.alerts.put_increment(alerts_df, batch_id)
        raise OSError("made-up failure after both outputs were written")

    risky_fields = {"user_id": None, "payment_method": "crypto"}
    inbox.deliver(
        [
            make_payment(i, second, **risky_fields)
            for i, second in [(5, midnight + 10), (6, midnight + 1_791), (7, None)]
        ]
    )
    with pytest.raises(StreamingQueryException):
        finish(
            *fraud.score_stream(
                clean_payments(inbox.stream()), lake, send_alerts=send_and_fail
            )
        )
    alerts_before_retry = collect_sorted_rows(lake.alerts.read(spark))
    finish(*fraud.score_stream(clean_payments(inbox.stream()), lake))
    assert collect_sorted_rows(lake.alerts.read(spark)) == alerts_before_retry

    counts_df = lake.scored.read(spark).select("transaction_id", "tx_count_30min")
    assert_rows_equal(
        counts_df,
        [*[(f"t{i}", 5) for i in range(5)], ("t5", 6), ("t6", 2), ("t7", None)],
    )
    assert_rows_equal(
        lake.alerts.read(spark).select("transaction_id", "fraud_score"), [("t5", 55)]
    )


def test_alert_is_sent_once_when_score_write_is_retried(
    spark, tmp_path, lake, monkeypatch
):
    inbox = Inbox(spark, tmp_path).deliver([make_payment(1, is_fraud=True)])
    sent_alerts = []

    def run_scoring():
        payments_df = clean_payments(inbox.stream())
        finish(
            *fraud.score_stream(
                payments_df,
                lake,
                send_alerts=lambda alerts_df, _: sent_alerts.extend(
                    alerts_df.collect()
                ),
            )
        )

    def fail_write(*_):
        raise OSError("made-up failure of the storage")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up failure"
    ):
        patch.setattr(type(lake.scored), "put_increment", fail_write)
        run_scoring()
    assert len(sent_alerts) == 1
    run_scoring()
    assert [alert.transaction_id for alert in sent_alerts] == ["t1"]
    assert_rows_equal(lake.scored.read(spark).select("transaction_id"), [("t1",)])


def test_console_sink_does_not_truncate_alerts(spark, capsys):
    merchant = "A very long name " * 5
    fraud.create_alert_sink("console")(
        create_landed_df(
            spark, [make_payment(i, merchant=merchant) for i in range(30)]
        ),
        0,
    )
    assert capsys.readouterr().out.count(merchant) == 30


def test_arrival_velocity_is_independent_of_batch_boundaries(spark, tmp_path, lake):
    records = generate_dense_payments(400, seed=2)
    inbox = Inbox(spark, tmp_path)
    flags_table = lake.table("flags")
    boundaries = (aware_utc_at(3_000), aware_utc_at(3_400))
    for _, batch in groupby(
        records,
        lambda record: sum(record["received_at"] > boundary for boundary in boundaries),
    ):
        finish(
            fraud.stream_velocity_flags(
                clean_payments(inbox.deliver(batch).stream()), flags_table
            )
        )
    assert_rows_equal(
        flags_table.read(spark).select("record_id", "tx_count_30min"),
        counts_on_arrival(records),
    )


def test_velocity_state_evicts_arrivals_outside_lookback_of_on_time_payments(
    spark, tmp_path
):
    counter = ArrivalTimeVelocityCounter(str(tmp_path))
    counter.count(
        create_cleaned_df(
            spark, [make_payment(1, -1), make_payment(2, 0), make_payment(3, 2_400)]
        ),
        0,
    )
    state_df = counter.after(0).read(spark).select(F.timestamp_seconds("second"))
    assert_rows_equal(state_df, [(naive_utc_at(0),), (naive_utc_at(2_400),)])

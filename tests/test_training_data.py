"""Tests for training data: CSV import and export, stratified splits and folds, and feature scaling."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import create_cleaned_df, create_landed_df, make_payment
from tests.compare import assert_rows_equal, assert_tables_equal
from tillwatch.jobs.training import export_examples, load_examples
from tillwatch.ml.csv_examples import parse_lines
from tillwatch.ml.features import FEATURES
from tillwatch.ml.splits import with_folds, with_split
from tillwatch.plans import training
from tillwatch.sources.landing import read_landed

HEADER = "amount,transaction_hour,is_weekend,fraud_score,is_fraud"


def create_labelled_df(spark, legitimate_count, fraud_count):
    return spark.range(legitimate_count + fraud_count).selectExpr(
        "id AS sample_id", f"int(id < {fraud_count}) AS is_fraud"
    )


def test_csv_lines_are_parsed_by_header_or_rejected_with_reason(spark, lake):
    # The malformed lines in these files are synthetic.
    lines_by_file = {
        1: [
            HEADER,
            " +1.5e2 ,007,TRUE,.5,0",
            "",
            HEADER,
            "1,24,0,0,0",
            "1e999,1,0,0,0",
            "1d,1,0,0,0",
            "1,1,0,0,2",
        ],
        2: [
            'note, "is_fraud" ,fraud_score,is_weekend,transaction_hour,amount',
            '"a, ""b""","false"," 5 ",1,23,-3.',
        ],
        3: ["amount,transaction_hour,is_weekend,fraud_score", "1,1,0,0"],
        4: [f"{HEADER},amount"],
    }
    records = [
        {"file_id": file_id, "line_no": line_no, "line_text": line}
        for file_id, lines in lines_by_file.items()
        for line_no, line in enumerate(lines, start=1)
    ]
    records.append({"file_id": 5, "line_no": 2, "line_text": "1,1,0,0,0"})
    examples_table = lake.table("examples")
    rejects_table = lake.table("rejects")
    load_examples(
        create_landed_df(spark, records, "training_csv_lines"),
        examples_table,
        rejects_table,
    )

    assert_rows_equal(
        examples_table.read(spark),
        [(1, 2, 150.0, 7, 1, 0.5, 0), (2, 2, -3.0, 23, 1, 5.0, 0)],
    )
    assert_rows_equal(
        rejects_table.read(spark).drop("line_text"),
        [
            (1, 3, "wrong_field_count"),
            (1, 4, "bad_value:amount"),
            (1, 5, "bad_value:transaction_hour"),
            (1, 6, "bad_value:amount"),
            (1, 7, "bad_value:amount"),
            (1, 8, "bad_value:is_fraud"),
            (3, 1, "bad_header:is_fraud"),
            (3, 2, "bad_header:is_fraud"),
            (4, 1, "bad_header:amount"),
            (5, 2, "no_header"),
        ],
    )


def test_header_join_result_is_unchanged_above_broadcast_limit(spark, tiny_data):
    lines_df = read_landed(spark, tiny_data, "training_csv_lines")
    assert_tables_equal(
        parse_lines(lines_df, max_broadcast_files=0), parse_lines(lines_df)
    )


def test_export_overwrites_previous_output_and_preserves_precision(spark, tmp_path):
    amounts = [0.1 + 0.2, 1e-7, 12_000_020.78, 1.7976931348623157e308]
    export_examples(create_cleaned_df(spark, [make_payment(1)]), str(tmp_path))
    records = [make_payment(1, amount=amount, is_fraud=True) for amount in amounts] + [
        make_payment(2, is_fraud=None)
    ] * 2
    examples_df = export_examples(create_cleaned_df(spark, records), str(tmp_path))
    assert_rows_equal(
        examples_df,
        [(amount, 12, 0, 25 + 30 * (amount > 5_000), 1) for amount in amounts],
    )


@pytest.mark.parametrize(
    ("honest", "frauds"), [(60_003, 1_208), (3, 1), (7, 0), (0, 0)]
)
def test_split_holds_out_20_percent_of_each_class(spark, honest, frauds):
    holdout_df = with_split(create_labelled_df(spark, honest, frauds)).filter(
        "split = 'test'"
    )
    class_counts_df = holdout_df.selectExpr(
        "count_if(is_fraud = 0)", "count_if(is_fraud = 1)"
    )
    assert_rows_equal(class_counts_df, [(round(honest / 5), round(frauds / 5))])


def test_fold_sizes_per_class_differ_by_at_most_one_row(spark):
    fold_sizes_df = (
        with_folds(create_labelled_df(spark, 60_003, 6))
        .groupBy("is_fraud", "fold")
        .count()
        .drop("fold")
    )
    assert_rows_equal(
        fold_sizes_df, [(0, 12_000)] * 2 + [(0, 12_001)] * 3 + [(1, 1)] * 4 + [(1, 2)]
    )


def test_class_with_fewer_rows_than_folds_is_rejected(spark):
    with pytest.raises(ValueError, match="class 1 has 4 usable rows"):
        with_folds(create_labelled_df(spark, 100, 4))


@pytest.mark.parametrize("deal", [with_split, with_folds])
def test_assignments_are_independent_of_row_order_and_partitioning(spark, deal):
    samples_df = create_labelled_df(spark, 900, 100)
    assert_tables_equal(
        deal(samples_df), deal(samples_df.orderBy(F.desc("sample_id")).repartition(3))
    )


def test_splits_and_folds_are_uncorrelated_with_ids_and_each_other(spark, small_data):
    split_df = training.stratified_split(spark, small_data)
    folds_df = training.stratified_kfold(spark, small_data)
    assignments_pdf = (
        split_df.join(folds_df, "sample_id").toPandas().sort_values("sample_id")
    )
    for mask in [
        assignments_pdf.split == "test",
        *[assignments_pdf.fold == fold for fold in range(5)],
    ]:
        assert mask.rolling(1_000).mean().dropna().between(0.1, 0.3).all()
    assert (
        assignments_pdf[assignments_pdf.split == "test"]
        .fold.value_counts(normalize=True)
        .between(0.1, 0.3)
        .all()
    )


def test_train_rows_are_scaled_to_zero_mean_and_unit_variance(spark, tiny_data):
    scaled_df = training.standard_scale(spark, tiny_data)
    assert_tables_equal(
        scaled_df.drop(*FEATURES), training.stratified_split(spark, tiny_data)
    )
    train_pdf = scaled_df.filter("split = 'train'").select(*FEATURES).toPandas()
    assert np.allclose(train_pdf.mean(), 0) and np.allclose(train_pdf.std(ddof=0), 1)

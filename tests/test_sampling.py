"""Tests for the size, independence and reproducibility of samples, splits and folds."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from iowarden.operators.sampling import stratified_sample, with_fold, with_side
from iowarden.queries import features, sampling
from iowarden.queries.inputs import read_complete_requests, read_feature_rows
from iowarden.queries.inputs_sql import IS_COMPLETE_SQL
from iowarden.schema import NUMERIC_COLUMNS
from tests.support import assert_same_rows, collect_rows, run_sql


def read_complete_rows(data_dir: str) -> list[dict]:
    select_list = ", ".join(NUMERIC_COLUMNS)
    return run_sql(
        data_dir, f"SELECT {select_list} FROM trace_v1 WHERE {IS_COMPLETE_SQL}"
    )


def assert_binomial(successes: int, n: int, p: float) -> None:
    assert abs(successes - p * n) <= 5 * math.sqrt(n * p * (1 - p)) + 2, (
        successes,
        n,
        p,
    )


@pytest.mark.parametrize(
    "query, column, shares",
    [
        (sampling.train_test_split, "side", {"train": 0.8, "test": 0.2}),
        (sampling.kfold_assign, "fold", dict.fromkeys(range(3), 1 / 3)),
    ],
)
def test_rows_are_assigned_once_in_expected_proportions(
    spark, data_dir, query, column, shares
):
    assigned_df = query(spark, data_dir)
    assert_same_rows(assigned_df.drop(column), read_complete_rows(data_dir))
    distinct_pdf = assigned_df.toArrow().to_pandas().drop_duplicates()
    assert not distinct_pdf.duplicated(list(NUMERIC_COLUMNS)).any()
    assert distinct_pdf[column].isin(shares).all()
    groups = [
        group
        for key in ("label", "recording_id")
        for _, group in distinct_pdf.groupby(key)
    ]
    for group in [distinct_pdf, *groups]:
        for value, share in shares.items():
            assert_binomial((group[column] == value).sum(), len(group), share)


def test_sample_split_and_folds_are_independent(spark, small_dir):
    requests_df = read_complete_requests(spark, small_dir).distinct()
    counts_df = (
        with_fold(with_side(stratified_sample(requests_df, 0.2)))
        .groupBy("side", "fold")
        .count()
    )
    n_rows = requests_df.count()
    counts = counts_df.collect()
    assert len(counts) == 6
    for side, _, count in counts:
        assert_binomial(count, n_rows, 0.2 * (0.2 if side == "test" else 0.8) / 3)


def test_sampling_depends_on_seed_but_not_on_partitioning_or_order(spark, tiny_dir):
    def sample_and_split(df, seed):
        return with_fold(
            with_side(stratified_sample(df, 0.5, seed), seed=seed), seed=seed
        )

    requests_df = read_complete_requests(spark, tiny_dir)
    expected = collect_rows(sample_and_split(requests_df, 42))
    for shuffled_df in (
        requests_df.repartition(16),
        requests_df.orderBy(F.desc("ts")).select(*requests_df.columns[::-1]),
    ):
        assert_same_rows(sample_and_split(shuffled_df, 42), expected)
    assert (
        not sample_and_split(requests_df, 43)
        .subtract(sample_and_split(requests_df, 42))
        .isEmpty()
    )


def test_requests_and_feature_rows_get_same_split_and_fold(spark, data_dir):
    columns = ("ts", "offset_bytes", "side", "fold")
    requests_df = with_fold(sampling.train_test_split(spark, data_dir)).select(*columns)
    features_df = with_fold(
        with_side(read_feature_rows(spark, data_dir).drop("recording_id"))
    )
    assert_same_rows(features_df.select(*columns), collect_rows(requests_df))


def test_recording_split_assigns_each_recording_to_one_split(spark, data_dir):
    rows = read_complete_rows(data_dir)
    positive_counts = Counter(row["recording_id"] for row in rows if row["label"] == 1)
    expected = [
        {
            "recording_id": recording_id,
            "n_rows": n_rows,
            "n_positive": positive_counts[recording_id],
        }
        for recording_id, n_rows in Counter(row["recording_id"] for row in rows).items()
    ]
    split_df = sampling.recording_split(spark, data_dir)
    assert_same_rows(split_df.drop("side"), expected)
    assert_binomial(split_df.where("side = 'test'").count(), len(expected), 0.2)
    requests_df = with_side(read_complete_requests(spark, data_dir), "recording")
    assert requests_df.join(split_df, ["recording_id", "side"], "left_anti").isEmpty()


def test_downsampling_keeps_five_percent_of_each_stratum(spark, data_dir):
    rows = collect_rows(features.prepare_features(spark, data_dir))
    sample = collect_rows(sampling.downsample_features(spark, data_dir))
    assert Counter(tuple(r.values()) for r in sample) <= Counter(
        tuple(r.values()) for r in rows
    )
    for column, bucket_width in (
        ("label", 1),
        ("process_id", 1),
        ("ts", 86_400_000_000),
    ):
        sample_counts = Counter(row[column] // bucket_width for row in sample)
        for stratum, n_rows in Counter(
            row[column] // bucket_width for row in rows
        ).items():
            assert_binomial(sample_counts[stratum], n_rows, 0.05)


def test_balance_report_matches_downsample_and_counts_four_files(spark, data_dir):
    report_df = sampling.sample_balance_report(spark, data_dir)
    balance_df = sampling.class_balance(spark, data_dir)
    assert_same_rows(report_df.select(*balance_df.columns), collect_rows(balance_df))
    sample_counts = Counter(
        row.label for row in sampling.downsample_features(spark, data_dir).collect()
    )
    for row in report_df.collect():
        assert (row.n_sampled, row.total_sampled) == (
            sample_counts[row.label],
            sample_counts.total(),
        )
        expected_pct = (
            pytest.approx(100 * row.n_sampled / sample_counts.total(), abs=0.005)
            if sample_counts
            else None
        )
        assert row.sample_pct == expected_pct
        assert row.n_files == 4 or (row.n_files < 4 and sample_counts.total() < 100)


def test_stratified_sample_supports_very_small_fractions(spark):
    df = spark.range(500_000_000).select(F.col("id").alias("ts"))
    assert_binomial(stratified_sample(df, 0.0000001).count(), 500_000_000, 0.0000001)


def test_balanced_sample_undersamples_majority_class(spark, data_dir):
    counts = Counter(
        row["label"] for row in read_complete_rows(data_dir) if row["label"] in (0, 1)
    )
    report = sampling.balanced_sample(spark, data_dir).collect()
    assert {row.label: row.n_rows for row in report} == counts
    for _, n_rows, rate, n_sampled in report:
        assert rate == min(counts.values()) / n_rows
        assert n_sampled == n_rows or rate < 1
        assert_binomial(n_sampled, n_rows, rate)


def test_invalid_arguments_are_rejected(spark):
    df = spark.range(1).toDF("ts")
    with pytest.raises(ValueError, match="between 0 and 1"):
        stratified_sample(df, 5)
    with pytest.raises(ValueError, match="recording_id"):
        with_side(df, "recording")
    with pytest.raises(ValueError, match="two folds"):
        with_fold(df, n_folds=1)

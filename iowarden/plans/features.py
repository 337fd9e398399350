"""Jobs that run between ingestion and training: validation, feature derivation and sampling."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from iowarden.functions.draws import SEED
from iowarden.operators.classes import balancing_rates, class_balance, class_counts
from iowarden.operators.features import find_invalid_requests, build_training_rows
from iowarden.operators.sampling import stratified_sample
from iowarden.sources.sinks import write_table
from iowarden.sources.stage_tables import (
    read_requests,
    read_training_table,
    write_training_table,
)
from iowarden.sources.storage import validate_no_path_overlap
from iowarden.sources.tables import create_report_df

log = logging.getLogger(__name__)

# Samples below this fraction are rebalanced before writing to avoid one tiny file per input split.
REPARTITION_BELOW_FRACTION = 0.2


def build_training_table(
    spark: SparkSession,
    requests_path: str,
    output: str,
    *,
    keep_recording_id: bool = False
) -> DataFrame:
    """Build the training table from ingested requests and return the written table.

    No shuffle is needed: each task writes its own rows to the few label partitions. Set
    ``keep_recording_id`` to split by recording later or to trace scores back to their recording;
    the id is never used as a feature.
    """
    validate_no_path_overlap(spark, requests_path, output)
    rows = build_training_rows(read_requests(spark, requests_path))
    return write_training_table(
        rows if keep_recording_id else rows.drop("recording_id"), output
    )


def quarantine_unusable(
    spark: SparkSession, requests_path: str, output: str
) -> DataFrame:
    """Write invalid requests with their rejection reason and return the written table."""
    validate_no_path_overlap(spark, requests_path, output)
    invalid_requests = find_invalid_requests(read_requests(spark, requests_path))
    return write_table(invalid_requests.hint("rebalance"), output)


def downsample(
    spark: SparkSession,
    table_path: str,
    output: str,
    fraction: float,
    seed: int = SEED,
    n_files: int | None = None,
) -> DataFrame:
    """Write and return a stratified sample of a training table, at the same fraction per class."""
    validate_no_path_overlap(spark, table_path, output)
    return write_sample(
        read_training_table(spark, table_path), output, fraction, seed, n_files
    )


def read_class_balance(spark: SparkSession, table_path: str) -> DataFrame:
    """Return the row count and percentage per label of a saved training table or sample."""
    return class_balance(read_training_table(spark, table_path))


def compare_sample_balance(
    spark: SparkSession, table_path: str, sample_path: str
) -> DataFrame:
    """Join a saved table's ``read_class_balance`` with that of its saved sample, by label."""
    sample = read_training_table(spark, sample_path)
    sample_balance = class_balance(sample).toDF(
        "sampled_label", "n_sampled", "sample_pct", "total"
    )
    total_sampled = F.zeroifnull(sample_balance.agg(F.max("total")).scalar())
    n_sampled = F.zeroifnull("n_sampled")
    full_balance = read_class_balance(spark, table_path)
    return full_balance.join(
        sample_balance, F.col("label").eqNullSafe(F.col("sampled_label")), "left"
    ).select(
        *full_balance.columns,
        n_sampled.alias("n_sampled"),
        F.when(total_sampled > 0, F.zeroifnull("sample_pct")).alias("sample_pct"),
        total_sampled.alias("total_sampled"),
        F.lit(len(sample.inputFiles())).alias("n_files"),
    )


def balance_training_table(
    spark: SparkSession, table_path: str, output: str, seed: int = SEED
) -> DataFrame:
    """Run ``write_balanced_sample`` on a saved training table."""
    validate_no_path_overlap(spark, table_path, output)
    return write_balanced_sample(read_training_table(spark, table_path), output, seed)


def write_sample(
    rows: DataFrame,
    output: str,
    fraction: float,
    seed: int = SEED,
    n_files: int | None = None,
) -> DataFrame:
    """Write a stratified sample of feature rows as a training table and log its class balance."""
    sample = _write_sampled_rows(
        stratified_sample(rows, fraction, seed), output, fraction, n_files
    )
    class_stats = class_balance(sample).collect()
    log.info(
        "The sample in %s has %d rows",
        output,
        class_stats[0].total_rows if class_stats else 0,
    )
    for label, n_rows, pct, _ in class_stats:
        log.info("Label %s: %d rows, %.2f%%", label, n_rows, pct)
    return sample


def write_balanced_sample(rows: DataFrame, output: str, seed: int = SEED) -> DataFrame:
    """Write a roughly class-balanced sample and return each class's counts and sampling rate."""
    counts = class_counts(rows)
    rates = balancing_rates(counts)
    fraction = sum(rates[label] * n for label, n in counts.items()) / max(
        1, sum(counts.values())
    )
    sampled_counts = class_counts(
        _write_sampled_rows(stratified_sample(rows, rates, seed), output, fraction)
    )
    report = [
        {
            "label": label,
            "n_rows": n,
            "rate": rates[label],
            "n_sampled": sampled_counts.get(label, 0),
        }
        for label, n in counts.items()
    ]
    schema = "label bigint, n_rows bigint, rate double, n_sampled bigint"
    return create_report_df(rows.sparkSession, report, schema)


def _write_sampled_rows(
    sample: DataFrame, output: str, fraction: float, n_files: int | None = None
) -> DataFrame:
    output_df = (
        sample.hint("rebalance")
        if fraction < REPARTITION_BELOW_FRACTION and n_files is None
        else sample
    )
    return write_training_table(output_df, output, n_files)

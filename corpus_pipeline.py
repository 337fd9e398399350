"""Pipeline that turns a raw text corpus into sharded training data.

    python corpus_pipeline.py DATA_DIR OUTPUT

Each stage takes the Spark session, the previous stage's output, and the data directory, which also
contains the ``labels`` and ``benchmark`` tables. Stages select only ``DOCUMENT_COLUMNS`` to avoid
column name collisions. They accept nulls in any column and return empty output for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from iowarden.llm import decontamination, jaccard, mixing, sharding, toxicity
from iowarden.llm.queries import N_SHARDS, fit_toxicity_chain, read_corpus_table
from iowarden.session import build_session
from iowarden.sources import storage
from iowarden.sources.sinks import materialize, save_table

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a chain fitted on ``labels`` flags as toxic; null text counts as empty."""
    return toxicity.drop_toxic(
        docs.select(*DOCUMENT_COLUMNS), fit_toxicity_chain(spark, sf_dir)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group, with the lowest id; keep all texts without words."""
    return jaccard.drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose benchmark overlap reaches 5%; duplicates are kept or dropped together."""
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return decontamination.drop_contaminated(docs.select(*DOCUMENT_COLUMNS), benchmark)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to three times to match round-robin source weights of 1, 2 and 3.

    A null source sorts last. Texts without words contribute nothing to the mix and are dropped.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    sizes = mixing.compute_document_sizes(docs)
    return mixing.resample_documents(
        mixing.mix_sources(sizes, mixing.assign_round_robin_weights(sizes)), docs
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every row, duplicates included, its size and a slot in one of 40 equal-byte shards."""
    output = storage.make_temp_path(spark, "shards")
    return sharding.reshard(docs.select(*DOCUMENT_COLUMNS), output, [1] * N_SHARDS).rows


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing the output of each."""
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline from the command line and write the output partitioned by shard."""
    parser = argparse.ArgumentParser(
        description="Turn a text corpus into sharded training data."
    )
    parser.add_argument(
        "data_dir", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="folder for the shards")
    args = parser.parse_args()
    spark = build_session("corpus pipeline")
    storage.validate_no_path_overlap(spark, args.data_dir, args.output)
    save_table(run(spark, args.data_dir), args.output, ["shard"])


if __name__ == "__main__":
    main()

"""Queries that apply this package's operators to the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from iowarden.llm import (
    decontamination,
    jaccard,
    language_model,
    licenses,
    mixing,
    neighbours,
    sharding,
    toxicity,
    warc,
)
from iowarden.llm.words import to_utf8_bytes
from iowarden.sources.storage import make_temp_path
from iowarden.sources.tables import read_parquet, table_path

N_SHARDS = 40
# Columns of the ``labels`` table, in the order the classifier chain predicts them.
LABELLED_CATEGORIES = ("quality", "toxic")


def read_corpus_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read the documents, benchmark, labels, pages or embeddings table."""
    return read_parquet(spark, table_path(data_dir, table))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, and the items they match."""
    overlap = decontamination.find_overlap(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return decontamination.measure_contamination(overlap).select(
        "document.doc_id",
        "n_words",
        "n_hit",
        _array_length(F.col("item_ids")).alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's exact matches of three license names (base) and all notice spans.

    The score is the fraction of unedited characters in the best match, or 0 if there is no match.
    """
    license_names = [notice.phrase for notice in licenses.LICENSE_NAMES]
    notices = F.col("notices")
    base_matches = F.filter(
        notices,
        lambda match: match["phrase"].isin(license_names) & (match["edits"] == 0),
    )
    similarities = F.transform(
        notices, lambda match: 1 - match["edits"] / F.length(match["phrase"])
    )
    return licenses.find_notices(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        _array_length(base_matches).alias("n_base"),
        F.array_min(base_matches["word"]).alias("first_word"),
        F.array_max(base_matches["word"]).alias("last_word"),
        _format_labels(base_matches).alias("base_labels"),
        _format_labels(notices).alias("labels"),
        F.zeroifnull(F.array_max(similarities)).alias("score"),
        _format_spans(notices, "label").alias("spans"),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest other embeddings for each embedding whose vec_id is divisible by 100."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    queries = embeddings.where(F.col("vec_id") % 100 == 0)
    return neighbours.search(neighbours.build_index(embeddings), queries)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to deduplicated WARC archives and read back each page's record."""
    archive_dir = make_temp_path(spark, "warc")
    warc.write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    records = warc.resolve_revisits(
        warc.read_archives(spark, archive_dir, with_payloads=False)
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot after resharding into 40 shards balanced by bytes."""
    documents = read_corpus_table(spark, data_dir)
    return sharding.reshard(
        documents, make_temp_path(spark, "shards"), [1] * N_SHARDS
    ).rows.select(
        "doc_id",
        "size",
        F.crc32(to_utf8_bytes()).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document when sources have round-robin weights 1, 2 and 3."""
    sizes = mixing.compute_document_sizes(read_corpus_table(spark, data_dir))
    mix = mixing.mix_sources(sizes, mixing.assign_round_robin_weights(sizes))
    return mix.documents.select(
        "document.doc_id", "size", "source_size", "target", "taken"
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a near-duplicate cluster (4-word shingles, Jaccard threshold 0.85)."""
    clusters = jaccard.cluster_near_duplicates(
        read_corpus_table(spark, data_dir), shingle_words=4, percent=85
    )
    component_id = F.col("first.doc_id").alias("component_id")
    return clusters.select("document.doc_id", "n_shingles", component_id)


def fit_toxicity_chain(spark: SparkSession, data_dir: str) -> toxicity.ClassifierChain:
    """Fit a classifier chain on the labelled documents in a data directory."""
    documents, labels = (
        read_corpus_table(spark, data_dir, t) for t in ("documents", "labels")
    )
    return toxicity.fit_chain(documents, labels, LABELLED_CATEGORIES)


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity flag and its probability for each labelled category."""
    documents = read_corpus_table(spark, data_dir).select("doc_id", "text")
    scored = toxicity.with_probabilities(documents, fit_toxicity_chain(spark, data_dir))
    is_toxic = F.col("p_toxic") > toxicity.THRESHOLD
    return scored.select("doc_id", is_toxic.alias("toxic"), "p_toxic", "p_quality")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under models trained on 90% of the documents."""
    documents = read_corpus_table(spark, data_dir)
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 10).eqNullSafe(0)
    vocabulary = language_model.build_vocabulary(documents.where(~held_out))
    encoded = language_model.encode(documents, vocabulary)
    model = language_model.train(encoded.where(~held_out), vocabulary)
    return language_model.score(encoded, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(vocabulary.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def _array_length(values: Column) -> Column:
    return F.size(values).cast("bigint")


def _format_labels(notices: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(notices["label"])), ",")


def _format_spans(spans: Column, label_field: str) -> Column:
    formatted = F.transform(
        spans,
        lambda span: F.concat_ws(":", span[label_field], span["start"], span["end"]),
    )
    return F.array_join(formatted, ",")

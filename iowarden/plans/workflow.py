"""End-to-end pipelines. Each stage persists its output, and a rerun resumes ingestion.

::

    <output>/ingest/            see ``sources.ingest_output``
    <output>/training_table/    partitioned by label
    <output>/models/            see ``plans.training``
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from iowarden.operators.learners import GBT, Learner
from iowarden.plans.features import build_training_table
from iowarden.plans.ingest import ingest
from iowarden.plans.training import ExperimentConfig, train
from iowarden.sources import storage
from iowarden.sources.ingest_output import IngestOutput
from iowarden.sources.recordings import RecordingSource

INGEST = "ingest"
TRAINING_TABLE = "training_table"
MODELS = "models"


def recordings_to_features(
    spark: SparkSession,
    source: RecordingSource,
    output: str,
    *,
    keep_recording_id: bool = False
) -> DataFrame:
    """Ingest ``source``, then build the training table and return the persisted result."""
    ingest_path = storage.join(output, INGEST)
    table_path = storage.join(output, TRAINING_TABLE)
    ingest(source, IngestOutput(spark, ingest_path))
    return build_training_table(
        spark, ingest_path, table_path, keep_recording_id=keep_recording_id
    )


def recordings_to_models(
    spark: SparkSession,
    source: RecordingSource,
    output: str,
    learners: Sequence[Learner] = (GBT,),
    experiment: ExperimentConfig = ExperimentConfig(),
) -> DataFrame:
    """Ingest, build features, train and save models; return reports with per-stage row counts."""
    training_df = recordings_to_features(spark, source, output, keep_recording_id=True)
    table_path = storage.join(output, TRAINING_TABLE)
    models_path = storage.join(output, MODELS)
    reports_df = train(
        spark, table_path, models_path, learners=learners, experiment=experiment
    )
    ingest_output = IngestOutput(spark, storage.join(output, INGEST))
    stage_counts = {
        "n_recordings": ingest_output.manifest_size().n_recordings,
        "n_ingested": ingest_output.requests().count(),
        "n_complete": training_df.count(),
    }
    return reports_df.withColumns(
        {name: F.lit(n).cast("bigint") for name, n in stage_counts.items()}
    )

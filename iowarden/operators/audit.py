"""Data quality checks on recorder uploads: file schemas, invalid headers and misfiled recordings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from iowarden.operators.features import is_complete
from iowarden.schema import SOURCE_HEADERS


def summarize_layouts(footers: DataFrame) -> DataFrame:
    """Count files, recordings and rows per file schema, formatted as ``header:TYPE|header:TYPE``."""
    columns = F.zip_with(
        "headers", "types", lambda header, dtype: F.concat_ws(":", header, dtype)
    )
    return footers.groupBy(F.array_join(columns, "|").alias("layout")).agg(
        F.count("*").alias("n_files"),
        F.count_distinct("recording_id").alias("n_recordings"),
        F.sum("n_rows").alias("n_rows"),
    )


def find_header_conflicts(footers: DataFrame) -> DataFrame:
    """List each upload's 'missing', 'doubled' (duplicated by an alias) and 'unknown' headers."""

    def build_issue(header: Column, problem: Column) -> Column:
        return F.struct(header.alias("header"), problem.alias("problem"))

    def check_header(aliases: tuple[str, ...]) -> Column:
        n_matches = F.size(F.array_intersect("headers", F.lit(list(aliases))))
        problem = F.when(n_matches == 0, "missing").when(n_matches > 1, "doubled")
        return build_issue(F.lit(aliases[0]), problem)

    known_headers = F.lit(
        [header for aliases in SOURCE_HEADERS.values() for header in aliases]
    )
    issues = F.concat(
        F.array(*map(check_header, SOURCE_HEADERS.values())),
        F.transform(
            F.array_except("headers", known_headers),
            lambda name: build_issue(name, F.lit("unknown")),
        ),
    )
    exploded = footers.select("upload_id", "recording_id", F.inline(issues))
    return exploded.where(F.isnotnull("problem"))


def reconcile_recordings(recordings: DataFrame, requests: DataFrame) -> DataFrame:
    """Count rows per recording and flag recordings whose labels conflict with their class folder.

    Requests are aggregated before the join, so a large recording shuffles only one row per task.
    """
    counts = requests.groupBy("recording_id").agg(
        F.count("*").alias("n_rows"),
        F.count_if(is_complete()).alias("n_complete"),
        F.count_if(F.col("label") == 1).alias("n_positive"),
    )
    in_attack_folder = F.col("class_folder") == "Ransomware"
    has_conflict = (F.col("n_rows") > 0) & (
        in_attack_folder != (F.col("n_positive") > 0)
    )
    return (
        recordings.select("recording_id", "class_folder")
        .join(counts, "recording_id", "left")
        .fillna(0, ["n_rows", "n_complete", "n_positive"])
        .withColumn("folder_conflict", has_conflict)
    )

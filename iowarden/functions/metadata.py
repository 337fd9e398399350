"""Column expressions for parsing recording metadata and building recording file paths."""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

# The folders that hold recordings, the metadata key naming the files that were on the attacked
# disk, and the values of that key whose recordings are ingested.
CLASS_FOLDERS = ("Benign", "Ransomware")
VICTIM_KEY = "Victim Data"
APPROVED_SETS = ("Set 1", "Set 2")

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
# Must not occur in any metadata, because Spark tolerates malformed values for keys in the schema.
_SENTINEL_KEY = f"seal_{uuid.uuid4().hex}"


def is_json_object(text: Column) -> Column:
    """Check whether ``text`` is exactly one strictly valid JSON object.

    Spark's JSON functions stop after the first value and ignore trailing content. To detect it,
    the text is parsed as the first element of an array whose second element is a sentinel. The
    parser only reaches the sentinel if nothing follows the object.
    """
    wrapped = F.concat(F.lit("["), text, F.lit(f', {{"{_SENTINEL_KEY}": true}}]'))
    elements = F.from_json(
        wrapped, f"array<struct<{_SENTINEL_KEY}: boolean>>", _STRICT_JSON_OPTIONS
    )
    return F.get(elements, 1)[_SENTINEL_KEY].isNotNull() & text.rlike(r"\A\s*\{")


def get_top_level_string(text: Column, key: str) -> Column:
    """Return the last value of ``key`` in the JSON object ``text``, or null if not a string."""
    # Spark coerces values of any type to string, so prefix real strings with 's' to identify them.
    prefixed = F.regexp_replace(text, _JSON_STRING_PATTERN, '"s$1"')
    value = F.from_json(prefixed, f"`s{key}` string", _STRICT_JSON_OPTIONS)[f"s{key}"]
    return F.get(F.regexp_extract_all(value, F.lit(r"(?s)\As(.*)"), 1), 0)


def extract_victim_data(metadata: Column) -> Column:
    """Return the victim data set name, or null if ``metadata`` is malformed or has none."""
    return F.when(is_json_object(metadata), get_top_level_string(metadata, VICTIM_KEY))


def data_path(class_folder: Column, folder_name: Column) -> Column:
    """Return the path of a recording's data file, relative to the root directory."""
    return F.format_string(
        "%1$s/%2$s/recording_%2$s.parquet", class_folder, folder_name
    )


def metadata_path(class_folder: Column, folder_name: Column) -> Column:
    """Return the path of a recording's metadata file, relative to the root directory."""
    return F.format_string(
        "%1$s/%2$s/recording_%2$s_metadata.json", class_folder, folder_name
    )

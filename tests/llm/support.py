"""Synthetic test corpora and pure Python reference tokenizers."""

import random
import re
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    },
    "benchmark": {"item_id": "int64", "text": "string"},
    "labels": {"doc_id": "int64", "quality": "int32", "toxic": "int32"},
    "pages": {"page_id": "int64", "url": "string", "html": "string"},
    "embeddings": {"vec_id": "int64", "embedding": pa.list_(pa.float32())},
}
# Added to every table to test for name collisions with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = (
    *(
        "_metadata",
        "row",
        "document",
        "key",
        "count",
        "words",
        "size",
        "shard",
        "slot",
        "start",
    ),
    *("node", "part", "p", "p_toxic", "score", "payload", "targets", "token", "file"),
)

NORMALIZED_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WHITESPACE_TOKEN_PATTERN = r"[^ \t\n\v\f\r]+"

_ASCII_LOWERCASE_TABLE = str.maketrans(ascii_uppercase, ascii_lowercase)


def reference_tokenize(text: str | None) -> list[str]:
    return re.findall(
        NORMALIZED_WORD_PATTERN, (text or "").translate(_ASCII_LOWERCASE_TABLE)
    )


def words(text: str | None) -> list[str]:
    return re.findall(
        WHITESPACE_TOKEN_PATTERN, (text or "").translate(_ASCII_LOWERCASE_TABLE)
    )


def generate_text(seed: int, n_words: int, n_spellings: int = 5_000) -> str:
    """Generate deterministic synthetic text from a vocabulary of ``n_spellings`` words."""
    return " ".join(
        f"w{n}" for n in random.Random(seed).choices(range(n_spellings), k=n_words)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return ``text`` with ``n_edits`` randomly chosen words replaced."""
    rng, tokens = random.Random(seed), text.split()
    for index in rng.sample(range(len(tokens)), n_edits):
        tokens[index] = f"x{rng.randrange(3)}"
    return " ".join(tokens)


def make_document(
    doc_id: int | None, text: str | None, source: str | None = "web"
) -> dict:
    n_chars = None if text is None else len(text)
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": None,
        "source": source,
        "n_chars": n_chars,
    }


def make_documents(texts: Iterable[str | None], start_id: int = 0) -> list[dict]:
    return [make_document(doc_id, text) for doc_id, text in enumerate(texts, start_id)]


def make_edge_case_documents(text: str, n_repeats: int = 1) -> list[dict]:
    """Return rows with nulls, blank text, duplicate rows and IDs, and a long repeat of ``text``."""
    return [
        make_document(-1, None),
        make_document(-2, "", None),
        make_document(-3, " \t\r\n"),
        make_document(-4, "ÉCOLE École\x00\x0b😀 İΣ \x1f!"),
        *[make_document(-5, text)] * 2,
        make_document(-5, "another text under the same id"),
        make_document(None, text, None),
        make_document(None, None),
        make_document(2**63 - 1, "\n".join([text] * n_repeats)),
    ]


def write_corpus(data_dir: Path, **tables: Sequence[Mapping]) -> str:
    """Write the given tables to ``data_dir`` and return its path; omitted tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, columns in SCHEMAS.items():
        rows = [
            dict.fromkeys(CONFLICTING_COLUMN_NAMES, "clash") | row
            for row in tables.get(name, [])
        ]
        schema = pa.schema(columns | dict.fromkeys(CONFLICTING_COLUMN_NAMES, "string"))
        pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)


def write_and_read_table(
    spark: SparkSession,
    data_dir: Path,
    rows: Sequence[Mapping],
    table_name: str = "documents",
) -> DataFrame:
    return spark.read.parquet(
        f"{write_corpus(data_dir, **{table_name: rows})}/{table_name}.parquet"
    )

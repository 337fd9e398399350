"""Two word tokenization schemes, implemented both in Spark SQL and for Python tasks.

Only A-Z are lowercased, so results do not depend on the locale or Unicode version. A null text
produces no tokens.
"""

import re
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens delimited by ASCII whitespace, including any punctuation.
SPACED_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Runs of digits, lowercase letters and non-ASCII characters.
PLAIN_WORD_PATTERN = "[a-z0-9\x80-\U0010ffff]+"

# Per-pattern ``bytes.translate`` tables that lowercase tokens and replace delimiters with spaces.
CASE_FOLD_TABLES = {
    pattern: bytes(
        b if re.match(pattern, chr(b)) else ord(" ") for b in bytes(range(256)).lower()
    )
    for pattern in (SPACED_WORD_PATTERN, PLAIN_WORD_PATTERN)
}


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def to_utf8_bytes(column: str = "text") -> Column:
    """Encode a text column as UTF-8 bytes, keeping its name. Nulls become empty bytes."""
    return text_or_empty(column).cast("binary").alias(column)


def extract_lowercase_words(pattern: str) -> Column:
    """Tokenize the ``text`` column into lowercase words matching ``pattern``."""
    lowercased = F.translate(text_or_empty(), ascii_uppercase, ascii_lowercase)
    return F.regexp_extract_all(lowercased, F.lit(pattern), 0)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded tokens, where text i is ``spellings[codes[offsets[i]:offsets[i + 1]]]``."""

    spellings: list[bytes]
    codes: np.ndarray
    offsets: np.ndarray

    def hashes(self, n_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each distinct token, or of its first ``n_bytes`` if given."""
        hash_fn = xxhash.xxh3_64_intdigest
        seed = n_bytes or 0
        return np.array(
            [hash_fn(word[:n_bytes], seed) for word in self.spellings], np.uint64
        )

    def text_numbers(self) -> np.ndarray:
        """Return the index of the source text for each token."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def split_words(texts: pa.Array, pattern: str) -> TokenizedTexts:
    """Tokenize an Arrow array of UTF-8 encoded texts, matching ``extract_lowercase_words``."""
    # Map empty texts to null, since Arrow would split them into a single empty token.
    normalized = [
        text.translate(CASE_FOLD_TABLES[pattern]).strip() or None
        for text in texts.to_pylist()
    ]
    token_lists = pc.ascii_split_whitespace(
        pa.array(normalized, pa.large_binary()).view(pa.large_string())
    )
    encoded = token_lists.flatten().view(pa.large_binary()).dictionary_encode()
    offsets = token_lists.offsets.to_numpy().astype(np.int64)
    return TokenizedTexts(
        encoded.dictionary.to_pylist(), encoded.indices.to_numpy(), offsets
    )

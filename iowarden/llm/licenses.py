"""Detect short license notices with fuzzy matching.

If a notice is split into k + 1 seeds, at least one still matches exactly after k edits. An
Aho-Corasick automaton finds all seeds in a single pass over a text, and only the spans around them
are verified by bounded edit-distance matching. The scan is map-only and needs no shuffle.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import accumulate, pairwise
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from iowarden.llm.tasks import split_batches_by_size
from iowarden.llm.words import CASE_FOLD_TABLES, PLAIN_WORD_PATTERN, to_utf8_bytes
from iowarden.session import ensure_parallelism


class LicenseNotice(NamedTuple):
    """A phrase that identifies a license, with the maximum edit distance allowed for a match."""

    label: str
    phrase: str
    max_edits: int


# The names of the three most common software licenses.
LICENSE_NAMES = (
    LicenseNotice("mit", "mit license", 1),
    LicenseNotice("apache", "apache license", 2),
    LicenseNotice("gpl", "general public license", 3),
)
# LICENSE_NAMES plus the names and opening phrases of other common terms of use.
NOTICES = (
    *LICENSE_NAMES,
    LicenseNotice("mit", "permission is hereby granted free of charge", 4),
    LicenseNotice("lgpl", "lesser general public license", 2),
    LicenseNotice("agpl", "affero general public license", 2),
    LicenseNotice("mpl", "mozilla public license", 2),
    LicenseNotice("bsd", "bsd license", 1),
    LicenseNotice("bsd", "redistribution and use in source and binary forms", 4),
    LicenseNotice("cc-by", "creative commons attribution", 3),
    LicenseNotice("cc-by-sa", "cc by sa", 0),
    LicenseNotice("cc-by-nc", "cc by nc", 0),
    LicenseNotice("cc-by-nd", "cc by nd", 0),
    LicenseNotice("public-domain", "public domain dedication", 3),
    LicenseNotice("proprietary", "all rights reserved", 2),
)

_NOTICES_SCHEMA = """
    doc_id bigint, n_words bigint,
    notices array<struct<
        word bigint, label string, phrase string, edits int, start bigint, end bigint
    >>
"""


def find_notices(
    documents: DataFrame, notices: Sequence[LicenseNotice] = NOTICES
) -> DataFrame:
    """Return each row's doc_id, n_words and the ``notices`` in its full text, ordered by position.

    A match is a span of whole words, compared ignoring case and punctuation. It records the index
    of its first ``word``, its edit distance (``edits``), and its ``start`` and ``end`` as code
    point offsets into the original text. All exact matches are reported. When a fuzzy match
    overlaps another match of the same phrase, the one with the fewest edits is kept, with ties
    going to the earliest and then the shortest.

    Null and empty texts have no words and no notices. Null and duplicate IDs are passed through,
    and empty input returns no rows.
    """
    for notice in notices:
        if not 0 <= notice.max_edits < len(_normalize_phrase(notice.phrase)):
            raise ValueError(
                f"{notice.phrase!r} is too short for {notice.max_edits} edits"
            )
    schema = StructType.fromDDL(_NOTICES_SCHEMA)
    texts = ensure_parallelism(
        documents.select(F.col("doc_id").cast("bigint"), to_utf8_bytes())
    )
    return texts.mapInArrow(
        partial(_scan, tuple(notices), to_arrow_schema(schema)), schema
    )


class NoticeMatcher:
    """Match notices using a seed automaton and fuzzy regex patterns, built once per task."""

    def __init__(self, notices: Sequence[LicenseNotice]):
        self._patterns = {}
        ends_by_seed = defaultdict(list)
        for notice in {
            raw._replace(phrase=_normalize_phrase(raw.phrase)) for raw in notices
        }:
            n_seeds = notice.max_edits + 1
            literal = regex.escape(notice.phrase)
            edit_limits = range(n_seeds)
            self._patterns[notice] = [
                regex.compile(f"(?:{literal}){{e<={n}}}") for n in edit_limits
            ]
            boundaries = [len(notice.phrase) * i // n_seeds for i in range(n_seeds + 1)]
            for start, end in pairwise(boundaries):
                ends_by_seed[notice.phrase[start:end]].append((notice, end))
        self._seeds = ahocorasick.Automaton()
        for seed, seed_ends in ends_by_seed.items():
            self._seeds.add_word(seed, seed_ends)
        self._seeds.make_automaton()

    def search(self, text: bytes) -> dict:
        """Return ``n_words`` and the matched ``notices`` for one text."""
        case_folded = text.translate(CASE_FOLD_TABLES[PLAIN_WORD_PATTERN])
        words = case_folded.split()
        normalized = b" ".join([b"", *words, b""]).decode(errors="replace")
        matches = self._verify(normalized, self._candidates(normalized))
        if not matches:
            return {"n_words": len(words), "notices": []}
        spans = [
            word.span()
            for word in regex.finditer("[^ ]+", case_folded.decode(errors="replace"))
        ]
        starts = accumulate((end - start + 1 for start, end in spans), initial=1)
        word_index_by_offset = {start: index for index, start in enumerate(starts)}
        notices = [
            {
                "word": word_index_by_offset[start],
                "label": notice.label,
                "phrase": notice.phrase,
                "edits": edits,
                "start": spans[word_index_by_offset[start]][0],
                "end": spans[word_index_by_offset[end + 1] - 1][1],
            }
            for start, end, notice, edits in sorted(matches)
        ]
        return {"n_words": len(words), "notices": notices}

    def _candidates(self, text: str) -> set[tuple[int, int, LicenseNotice]]:
        """Return word-aligned spans within ``max_edits`` of the bounds implied by a seed match."""
        candidates = set()
        for last_index, seed_ends in self._seeds.iter(text) if self._patterns else ():
            for notice, seed_end in seed_ends:
                space_index = last_index - seed_end
                left_spaces = _find_nearby_spaces(text, space_index, notice.max_edits)
                right_spaces = _find_nearby_spaces(
                    text, space_index + 1 + len(notice.phrase), notice.max_edits
                )
                candidates.update(
                    (a + 1, b, notice)
                    for a in left_spaces
                    for b in right_spaces
                    if a < b
                )
        return candidates

    def _verify(
        self, text: str, candidates: Iterable[tuple[int, int, LicenseNotice]]
    ) -> list[tuple]:
        verified = []
        for start, end, notice in candidates:
            for edits, pattern in enumerate(self._patterns[notice]):
                if pattern.fullmatch(text[start:end]):
                    verified.append((edits, start, end, notice))
                    break
        best_matches = []
        covered_offsets = defaultdict(set)
        for edits, start, end, notice in sorted(verified):
            if edits == 0 or covered_offsets[notice].isdisjoint(range(start, end)):
                covered_offsets[notice].update(range(start, end))
                best_matches.append((start, end, notice, edits))
        return best_matches


def _normalize_phrase(phrase: str) -> str:
    return b" ".join(
        phrase.encode().translate(CASE_FOLD_TABLES[PLAIN_WORD_PATTERN]).split()
    ).decode()


def _find_nearby_spaces(text: str, position: int, max_distance: int) -> list[int]:
    nearby = range(
        max(position - max_distance, 0), min(position + max_distance + 1, len(text))
    )
    return [i for i in nearby if text[i] == " "]


def _scan(
    notices: Sequence[LicenseNotice],
    schema: pa.Schema,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    matcher = NoticeMatcher(notices)
    for batch in split_batches_by_size(batches):
        rows = [row | matcher.search(row["text"]) for row in batch.to_pylist()]
        yield pa.RecordBatch.from_pylist(rows, schema)

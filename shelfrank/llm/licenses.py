"""Fuzzy matching of short license notices in text.

A phrase that allows k edits is split into k + 1 seeds, so any match contains at least one seed
exactly. An Aho-Corasick automaton finds all seeds in a single pass over the text, and only those
candidate positions are verified with the bounded-error matching of the `regex` library.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Mapping
from itertools import accumulate, pairwise
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfrank.llm.columnar import SPLIT_AT_PUNCTUATION, iter_chunks
from shelfrank.llm.frames import select_id_and_text

# Standard names of the four most common license families, mapped to their labels.
COMMON_NOTICES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Adds more licenses, and phrases that identify a license without naming it.
NOTICES = COMMON_NOTICES | {
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "permission is hereby granted free of charge": "mit",
    "creative commons attribution": "cc-by",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "public domain dedication": "cc0",
    "all rights reserved": "all-rights-reserved",
}

SCAN_RESULT_SCHEMA = (
    "doc_id long, n_words long, notices array<struct<"
    "word: long, start: long, end: long, phrase: string, label: string, edits: int, score: double>>"
)


class PhraseMatch(NamedTuple):
    """A match of `phrase` spanning words `first` to `last`, with edit distance `edits`."""

    edits: int
    first: int
    last: int
    phrase: str


def scan_licenses(
    documents: DataFrame, notices: Mapping[str, str] = NOTICES, chars_per_edit: int = 10
) -> DataFrame:
    """Return each row's `doc_id`, `n_words` and the `notices` found in its full `text`, in order.

    `notices` maps phrases to labels. Phrases and texts are normalized by lowercasing A-Z, splitting
    on non-alphanumeric ASCII and joining the words with single spaces. A match spans whole words,
    with one edit allowed per `chars_per_edit` characters of the phrase. Each match has the
    zero-based index of its first `word`, its `start` and `end` in code points of the original text,
    its `edits`, and a `score` that is 1 for an exact match. All exact matches are reported; a fuzzy
    match is dropped if it overlaps a better or earlier match of the same phrase.

    Null or empty text has no words and no notices. Duplicate rows and rows with a null `doc_id`
    each get a result. Other columns are ignored. No shuffle is required.
    """
    labels = {
        " ".join(filter(None, _fields(phrase))): label
        for phrase, label in notices.items()
    }
    if not labels or "" in labels or chars_per_edit < 2:
        raise ValueError(
            "there must be phrases, each with a word, and chars_per_edit must be > 1"
        )
    schema = to_arrow_schema(StructType.fromDDL(SCAN_RESULT_SCHEMA))

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = NoticeFinder(labels, chars_per_edit)
        for chunk in iter_chunks(batches):
            n_words, matches = zip(*map(finder.scan, chunk["text"].to_pylist()))
            yield pa.record_batch([chunk["doc_id"], n_words, matches], schema=schema)

    return select_id_and_text(documents).mapInArrow(scan_batches, SCAN_RESULT_SCHEMA)


class NoticeFinder:
    """Finds labelled phrases using a seed automaton and fuzzy regex verification."""

    def __init__(self, labels: Mapping[str, str], chars_per_edit: int):
        self.labels = labels
        self.allowed = {phrase: len(phrase) // chars_per_edit for phrase in labels}
        self.patterns = {
            phrase: regex.compile(
                f"(?:{regex.escape(phrase)}){{e<={max_edits}}}", regex.BESTMATCH
            )
            for phrase, max_edits in self.allowed.items()
        }
        self.seeds = ahocorasick.Automaton()
        for phrase, max_edits in self.allowed.items():
            seed_offsets = [
                len(phrase) * i // (max_edits + 1) for i in range(max_edits + 2)
            ]
            for start, end in pairwise(seed_offsets):
                seed = phrase[start:end]
                self.seeds.add_word(seed, [*self.seeds.get(seed, []), (phrase, end)])
        self.seeds.make_automaton()

    def scan(self, text: str) -> tuple[int, list[dict]]:
        """Return the word count of a text and the notices found in it."""
        fields = _fields(text)
        words = list(filter(None, fields))
        normalized = " ".join(words)
        candidates = {
            (phrase, last_char + 1 - seed_end)
            for last_char, seed_entries in self.seeds.iter(normalized)
            for phrase, seed_end in seed_entries
        }
        if not candidates:
            return len(words), []
        starts = _field_offsets(words)
        matches = {
            match
            for candidate in candidates
            for match in self._verify(normalized, starts, *candidate)
        }
        original_starts = [
            start for start, field in zip(_field_offsets(fields), fields) if field
        ]
        notices = [
            {
                "word": first,
                "start": original_starts[first],
                "end": original_starts[last] + len(words[last]),
                "phrase": phrase,
                "label": self.labels[phrase],
                "edits": edits,
                "score": 1 - edits / len(phrase),
            }
            for edits, first, last, phrase in _select_best_matches(matches)
        ]
        return len(words), sorted(
            notices, key=lambda notice: (notice["word"], notice["phrase"])
        )

    def _verify(
        self, normalized: str, starts: list[int], phrase: str, offset: int
    ) -> Iterator[PhraseMatch]:
        """Yield matching word spans near `offset`, the phrase start implied by a seed match."""
        max_edits = self.allowed[phrase]

        def words_starting_near(position: int) -> range:
            first = bisect_left(starts, position - max_edits)
            return range(first, bisect_right(starts, position + max_edits))

        for first in words_starting_near(offset):
            for stop in words_starting_near(offset + len(phrase) + 1):
                span = (
                    normalized[starts[first] : starts[stop] - 1] if first < stop else ""
                )
                if match := self.patterns[phrase].fullmatch(span):
                    yield PhraseMatch(sum(match.fuzzy_counts), first, stop - 1, phrase)


def _fields(text: str) -> list[str]:
    """Split text into normalized words, with an empty field between consecutive separators."""
    return text.encode().translate(SPLIT_AT_PUNCTUATION).decode().split(" ")


def _field_offsets(fields: list[str]) -> list[int]:
    """Return the start offsets of the space-joined fields, plus the offset of the next field."""
    return list(accumulate((len(field) + 1 for field in fields), initial=0))


def _select_best_matches(matches: set[PhraseMatch]) -> Iterator[PhraseMatch]:
    covered_words: set[tuple[str, int]] = set()
    for match in sorted(matches):
        match_words = {
            (match.phrase, word) for word in range(match.first, match.last + 1)
        }
        if match.edits == 0 or covered_words.isdisjoint(match_words):
            covered_words |= match_words
            yield match

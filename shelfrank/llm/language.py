"""Language identification with unigram models over a fixed public subword vocabulary.

Each language has its own probability for every subword piece. A word's probability is summed over
all its segmentations, so no single tokenization favours a language. The probabilities are fitted by
expectation-maximisation; the vocabulary itself is never changed.

A uniform background model represents all languages not seen in training. Without it, a page in an
unknown script would be classified as English because of a single English word.
"""

from collections.abc import Collection, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.columnar import (
    SPACE,
    WordCache,
    binary_column,
    byte_lengths,
    get_bytes_and_offsets,
    iter_chunks,
    build_translation_table,
    lengths_to_offsets,
    concat_ranges,
    release_memory,
    offsets_to_row_indices,
    slices_by_size,
    find_word_spans,
)
from shelfrank.llm.frames import (
    broadcast_object,
    restore_input_columns,
    alias_input_columns,
    text_or_empty,
    deterministic_uniform,
)
from shelfrank.llm.lattice import Lattice, PieceTrie
from shelfrank.operators.groups import top_per_group
from shelfrank.partitioning import default_task_count
from shelfrank.sources.scratch import materialize, scratch_scope

UNDETERMINED = "und"
HAS_LETTER = r"\p{L}"
# Split on every ASCII non-letter, since digits and punctuation carry little language signal.
SPLIT_AT_NON_LETTERS = build_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalpha())
)
# Maximum word length. Longer runs of letters are split into several words to limit lattice depth.
WORD_BYTES = 240
# Bytes of words per lattice. A lattice uses about 100 times this much memory.
LATTICE_BYTES = 1 << 18
# Minimum probability mass spread over all pieces, so unseen pieces have non-zero probability.
SMOOTHING = 0.01
# Limits the size of the broadcast model, which takes four bytes per language and piece.
MAX_LANGUAGES = 500


@dataclass(frozen=True)
class LanguageModel:
    """Log probabilities with a row per piece of `trie` and a column per language."""

    trie: PieceTrie
    languages: tuple[str, ...]
    log_probabilities: np.ndarray


def fit_language_model(
    documents: DataFrame,
    rank_file: str,
    max_per_language: int = 3_000,
    iterations: int = 3,
) -> LanguageModel:
    """Fit a model on the full `text` of up to `max_per_language` documents for each `lang`.

    Documents are sampled by text hash, so the sample does not depend on partitioning. Rows with a
    null `lang` or no letters are ignored. `rank_file` is a byte-level vocabulary.
    """
    spark = documents.sparkSession
    trie = PieceTrie.from_rank_file(rank_file)
    labelled = documents.select(F.col("lang").cast("string"), text_or_empty()).dropna()
    with scratch_scope(spark):
        texts = _sample_per_language(labelled, max_per_language).filter(
            F.col("text").rlike(HAS_LETTER)
        )
        partial_counts = texts.mapInArrow(
            _count_words, "lang string, word binary, n long"
        )
        word_counts = materialize(
            partial_counts.groupBy("lang", "word").agg(F.sum("n").alias("n"))
        )
        languages = tuple(
            sorted(row.lang for row in word_counts.select("lang").distinct().collect())
        )
        uniform_counts = np.ones((trie.n_pieces, len(languages)))
        model = LanguageModel(trie, languages, _smoothed_log_probs(uniform_counts))
        for _ in range(iterations):
            model = replace(
                model,
                log_probabilities=_smoothed_log_probs(
                    _expected_counts(word_counts, model)
                ),
            )
    return model


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, the most likely language of the full `text`, and its posterior `score`.

    The prior is uniform over the trained languages and the background model, so a text that fits
    no trained language gets the closest one with a score near 0. Ties are broken by language name.

    A text that is null or has no letters gets `und` with score 0, as does every text if the model
    has no languages. All rows and columns are preserved, including duplicates and nulls; existing
    `lang_pred` and `score` columns are replaced. No shuffle is required.
    """
    if not model.languages:
        return documents.withColumns(
            {"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)}
        )
    scorer = broadcast_object(documents.sparkSession, LanguageScorer(model))

    @F.arrow_udf("lang_pred string, score double")
    def identify(texts: pa.Array) -> pa.Array:
        return scorer.value.identify(texts)

    # Mark the UDF nondeterministic so that filter pushdown does not evaluate it twice.
    predictions = documents.withColumn(
        "lang_pred", identify.asNondeterministic()(text_or_empty())
    )
    return predictions.withColumns(
        {name: F.col("lang_pred")[name] for name in ("lang_pred", "score")}
    )


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.65,
) -> DataFrame:
    """Return rows classified as one of `languages` with a score of at least `min_score`.

    Rows are returned unchanged. `languages` defaults to all languages in the model.
    """
    predictions = identify_languages(
        documents.select(*alias_input_columns(documents), "text"), model
    )
    is_allowed = F.col("lang_pred").isin(
        *set(languages or model.languages) - {UNDETERMINED}
    )
    return predictions.filter(is_allowed & (F.col("score") >= min_score)).select(
        restore_input_columns(documents)
    )


class LanguageScorer:
    """Applies a model inside a task, running the forward algorithm once per distinct word."""

    def __init__(self, model: LanguageModel):
        self.model = model
        background_log_probs = _smoothed_log_probs(np.ones((model.trie.n_pieces, 1)))
        self.log_probabilities = np.hstack(
            [model.log_probabilities, background_log_probs]
        )
        # Each word stores one score per language, so use smaller chunks for more languages.
        self.chunk_bytes = (16 << 20) // max(4, len(model.languages))
        self.memo = WordCache(capacity=2 * self.chunk_bytes)

    def identify(self, texts: pa.Array) -> pa.Array:
        """Return the `lang_pred` and `score` of each text."""
        slices = slices_by_size(byte_lengths(texts), self.chunk_bytes)
        log_likelihoods = np.concatenate(
            [self.log_likelihoods(texts[rows]) for rows in slices]
        )
        release_memory()
        best_language = pa.array(self.model.languages).take(
            log_likelihoods[:, :-1].argmax(axis=1)
        )
        odds = np.exp(log_likelihoods - log_likelihoods.max(axis=1, keepdims=True))
        posterior = odds[:, :-1].max(axis=1) / odds.sum(axis=1)
        has_letter = pc.match_substring_regex(texts, HAS_LETTER)
        language = pc.if_else(has_letter, best_language, UNDETERMINED)
        score = pc.if_else(has_letter, posterior, 0.0)
        return pa.StructArray.from_arrays([language, score], ["lang_pred", "score"])

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return a text-by-language log-likelihood matrix, with the background model last."""
        words, offsets = split_words(texts)
        word_scores = self.memo.lookup(words, self._score_words).flatten().to_numpy()
        by_language = word_scores.reshape(-1, self.log_probabilities.shape[1]).T
        text_indices = offsets_to_row_indices(offsets)
        return np.column_stack(
            [np.bincount(text_indices, scores, len(texts)) for scores in by_language]
        )

    def _score_words(self, words: pa.Array) -> pa.Array:
        scores = np.empty((len(words), self.log_probabilities.shape[1]), np.float32)
        for rows in slices_by_size(byte_lengths(words), LATTICE_BYTES):
            lattice = Lattice(words[rows], self.model.trie)
            scores[rows] = lattice.log_likelihoods(self.log_probabilities)
        return pa.FixedSizeListArray.from_arrays(scores.ravel(), scores.shape[1])


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the lowercased words of all texts as a binary array, and the per-text offsets."""
    data, offsets = get_bytes_and_offsets(pc.utf8_lower(texts))
    normalized, starts, lengths = find_word_spans(data, offsets, SPLIT_AT_NON_LETTERS)
    word_offsets = lengths_to_offsets(lengths)
    n_parts = (lengths - 1) // WORD_BYTES + 1
    part_starts = np.repeat(word_offsets[:-1], n_parts) + WORD_BYTES * concat_ranges(
        0, n_parts
    )
    words = binary_column(
        normalized[normalized != SPACE], np.append(part_starts, word_offsets[-1])
    )
    return words, lengths_to_offsets(n_parts)[np.searchsorted(starts, offsets)]


def _sample_per_language(labelled: DataFrame, limit: int) -> DataFrame:
    """Sample up to `limit` distinct texts per language.

    Downsample to about twice the limit first, so that each language's texts fit in one task.
    """
    language_counts = labelled.groupBy("lang").count().take(MAX_LANGUAGES + 1)
    if len(language_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has more than {MAX_LANGUAGES} values; is it really a language?"
        )
    fractions = F.create_map(
        *(F.lit(item) for lang, n in language_counts for item in (lang, 2 * limit / n))
    )
    fraction = fractions.cast("map<string, double>")[F.col("lang")]
    downsampled = labelled.filter(deterministic_uniform("text") < fraction)
    sample = top_per_group(
        downsampled.distinct(), ["lang"], [F.xxhash64("text")], limit
    )
    return sample.select("lang", "text").repartition(
        default_task_count(labelled.sparkSession)
    )


def _split_by_language(chunk: pa.RecordBatch) -> Iterator[tuple[str, pa.RecordBatch]]:
    for language in chunk["lang"].unique().to_pylist():
        yield language, chunk.filter(pc.equal(chunk["lang"], language))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        for language, rows in _split_by_language(chunk):
            words, counts = split_words(rows["text"])[0].value_counts().flatten()
            languages = pa.repeat(language, len(words))
            yield pa.record_batch({"lang": languages, "word": words, "n": counts})


def _expected_counts(word_counts: DataFrame, model: LanguageModel) -> np.ndarray:
    """Run one E-step, collecting at most one value per language and piece to the driver."""
    broadcast_model = broadcast_object(word_counts.sparkSession, model)

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        local_model = broadcast_model.value
        counts = np.zeros(local_model.log_probabilities.shape)
        for chunk in iter_chunks(batches, "word", LATTICE_BYTES):
            for language, rows in _split_by_language(chunk):
                lang_idx = local_model.languages.index(language)
                counts[:, lang_idx] += Lattice(
                    rows["word"], local_model.trie
                ).expected_counts(
                    local_model.log_probabilities[:, lang_idx].astype(float),
                    rows["n"].to_numpy(),
                )
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "n": counts[counts != 0]}
        )

    total_counts = (
        word_counts.mapInArrow(compute_partial_counts, "cell long, n double")
        .groupBy("cell")
        .sum("n")
    )
    try:
        cells, sums = total_counts.toArrow().columns
    finally:
        broadcast_model.destroy()
    counts = np.zeros(model.log_probabilities.shape)
    counts.flat[cells.to_numpy()] = sums.to_numpy()
    return counts


def _smoothed_log_probs(counts: np.ndarray) -> np.ndarray:
    """Convert counts to log probabilities with Witten-Bell smoothing.

    Languages with fewer repeated pieces reserve more probability mass for unseen ones.
    """
    n_seen = counts.sum(axis=0)
    n_distinct = np.minimum(counts, 1).sum(axis=0)
    reserved_mass = np.maximum(SMOOTHING, n_distinct / (n_seen + n_distinct))
    probabilities = (1 - reserved_mass) * counts / n_seen + reserved_mass / len(counts)
    return np.log(probabilities).astype(np.float32)

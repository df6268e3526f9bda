"""An exact Jaccard self-join on word shingles, using a token-group matrix.

Similar sets are grouped, and the matrix records the union of each group's tokens. A set's overlap
with that union is an upper bound on its overlap with any member, so it is only compared against
groups where the bound reaches the threshold (based on Li, Yu and Koudas, VLDB 2021).

Two optimisations keep the matrix small without losing any matches: identical sets are deduplicated,
and a set is pruned if so many of its tokens are exclusive to it that no group can qualify.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.columnar import (
    SPLIT_AT_SPACE,
    GOLDEN_RATIO_64,
    iter_chunks,
    list_column,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    splitmix64,
    hash_sequences,
    word_hashes,
)
from shelfrank.llm.frames import (
    DOCUMENT_KEY,
    document_key,
    restore_input_columns,
    alias_input_columns,
    materialize_result,
    text_or_empty,
)
from shelfrank.llm.linking import (
    SimilarityPredicate,
    cluster_similar_items,
    count_similar,
)
from shelfrank.partitioning import hide_partitioning
from shelfrank.sources.scratch import materialize

# Maximum number of cells in each block of a group's set-token matrix built by a task.
MAX_MATRIX_CELLS = 1 << 22

SUMMARY_SCHEMA = "doc_id long, doc_no long, text_hash long, node long, n_shingles long, witnesses array<long>"


@dataclass(frozen=True)
class JaccardSettings:
    """The shingle size in words and the minimum Jaccard similarity for linking two texts."""

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        if self.shingle_words <= 0 or not 0 < self.threshold <= 1:
            raise ValueError(
                f"shingle_words must be > 0 and threshold in (0, 1]: {self}"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as an integer ratio, so rounding cannot drop pairs exactly on it."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def max_misses(self) -> Column:
        """Return how many of a set's `n_shingles` may be missing from a linked set."""
        numerator, denominator = self.ratio
        return F.expr(f"n_shingles * {denominator - numerator} DIV {denominator}")


def cluster_near_duplicates(
    documents: DataFrame,
    rule: JaccardSettings = JaccardSettings(),
    count_links: bool = False,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `component_size` for every row.

    Text is split on ASCII whitespace, with A-Z lowercased. All shingles are used regardless of text
    length; a text with too few words forms a single shingle. `component_id` is the smallest id in
    the row's connected component, and `component_size` is the component's row count, including the
    row itself. Shingles and sets are compared by 64-bit hashes.

    A text that is null or has no words has an empty set and no links. Duplicate rows each get a
    result. A row with a null id can link others but never supplies the component id. Other columns
    are ignored.

    `count_links` adds `n_links`, the exact number of other rows directly linked to each row.
    Unlike clustering, this is quadratic in the number of distinct sets in a group.
    """
    columns = ["doc_id", "n_shingles", "component_id", "component_size"]
    clusters = _compute_clusters(documents, rule, count_links)
    return clusters.select([*columns, "n_links"] if count_links else columns)


def drop_near_duplicates(
    documents: DataFrame, rule: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Keep the row with the smallest id in each cluster found by `cluster_near_duplicates`.

    All columns are preserved. Among rows with the same id and text, an arbitrary one is kept.
    """
    duplicates = (
        _compute_clusters(documents, rule)
        .filter(~F.col("is_first"))
        .select(DOCUMENT_KEY)
    )
    keyed_docs = documents.select(*alias_input_columns(documents), *document_key())
    canonical_docs = keyed_docs.join(duplicates, DOCUMENT_KEY, "left_anti")
    return canonical_docs.dropDuplicates(DOCUMENT_KEY).select(
        restore_input_columns(documents)
    )


def build_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, and the per-text offsets."""
    words, word_offsets = word_hashes(texts, SPLIT_AT_SPACE)
    n_words = np.diff(word_offsets)
    pad_width = shingle_words - 1
    # Zero-pad each text so that one with too few words still forms a full shingle.
    padded = np.insert(words, np.repeat(word_offsets[1:], pad_width), 0)
    windows = np.zeros(len(padded) - pad_width, np.uint64)
    for position in range(shingle_words):
        windows *= GOLDEN_RATIO_64
        windows += padded[position : position + len(windows)]
    counts = np.maximum(n_words - pad_width, np.minimum(n_words, 1))
    tokens = splitmix64(
        windows[concat_ranges(lengths_to_offsets(n_words + pad_width)[:-1], counts)]
    )

    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        tokens[start:end].sort()
    is_new = tokens != np.roll(tokens, 1)
    is_new[offsets[:-1][counts > 0]] = True
    return tokens[is_new], lengths_to_offsets(is_new)[offsets]


def _compute_clusters(
    documents: DataFrame, rule: JaccardSettings, count_links: bool = False
) -> DataFrame:
    texts = documents.select(
        F.col("doc_id").cast("long"), *document_key(), text_or_empty()
    )

    def build_clusters() -> DataFrame:
        summaries = materialize(
            texts.mapInArrow(partial(_summarise_shingle_sets, rule), SUMMARY_SCHEMA)
        )
        sets = materialize(
            _load_shingle_sets(texts, _select_candidates(summaries, rule), rule)
        )
        assignments = materialize(_assign_groups(sets, rule))
        bucketed_sets = materialize(_assign_candidate_groups(assignments, sets, rule))
        rows = (
            _with_link_counts(summaries, bucketed_sets, rule)
            if count_links
            else summaries
        )
        return _label_components(
            rows,
            cluster_similar_items(
                bucketed_sets, partial(_build_jaccard_predicate, rule)
            ),
        )

    return materialize_result(documents.sparkSession, build_clusters)


def _summarise_shingle_sets(
    rule: JaccardSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each row's set hash, set size and tokens sampled from a fixed hash range (`witnesses`).

    All sets sample the same range, so a sampled token seen only once is exclusive to its set.
    The range is twice as wide as needed to prune a set made up entirely of exclusive tokens.
    """
    max_sampled_hash = int(min(1, 2 * (1 - rule.threshold)) * 2**63) * 2 - 1
    for chunk in iter_chunks(batches):
        tokens, offsets = build_shingle_sets(chunk["text"], rule.shingle_words)
        is_sampled = tokens <= max_sampled_hash
        sampled_tokens = list_column(
            tokens[is_sampled].view(np.int64), lengths_to_offsets(is_sampled)[offsets]
        )
        yield pa.record_batch(
            {
                **{name: chunk[name] for name in ("doc_id", *DOCUMENT_KEY)},
                "node": hash_sequences(tokens, offsets),
                "n_shingles": np.diff(offsets),
                "witnesses": sampled_tokens,
            }
        )


def _select_candidates(summaries: DataFrame, rule: JaccardSettings) -> DataFrame:
    """Return one document key per distinct set, pruning sets with too many exclusive tokens sampled."""
    sampled_tokens = summaries.select("node", F.explode("witnesses").alias("token"))
    token_nodes = sampled_tokens.groupBy("token").agg(
        F.min("node").alias("node"), F.max("node").alias("last")
    )
    exclusive_counts = (
        token_nodes.filter(F.col("node") == F.col("last")).groupBy("node").count()
    )
    sets = summaries.filter(F.col("n_shingles") > 0).groupBy("node")
    sets = sets.agg(F.min(F.struct(*DOCUMENT_KEY, "n_shingles")).alias("first"))
    set_stats = (
        sets.select("node", "first.*")
        .join(exclusive_counts, "node", "left")
        .fillna({"count": 0})
    )
    return set_stats.filter(F.col("count") <= rule.max_misses()).select(DOCUMENT_KEY)


def _load_shingle_sets(
    texts: DataFrame, candidate_keys: DataFrame, rule: JaccardSettings
) -> DataFrame:
    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            tokens, offsets = build_shingle_sets(chunk["text"], rule.shingle_words)
            token_lists = list_column(tokens.view(np.int64), offsets)
            yield pa.record_batch(
                {"node": hash_sequences(tokens, offsets), "tokens": token_lists}
            )

    candidate_texts = texts.join(
        candidate_keys, DOCUMENT_KEY, "left_semi"
    ).dropDuplicates(DOCUMENT_KEY)
    sets = candidate_texts.select("text").mapInArrow(
        shingle_batches, "node long, tokens array<long>"
    )
    return sets.withColumn("n_shingles", F.size("tokens").cast("long"))


def _assign_groups(sets: DataFrame, rule: JaccardSettings) -> DataFrame:
    """Compute each set's `group`, exclusive token count (`n_private`) and prefix-filter `probes`.

    The group key is the smallest token whose frequency is within a factor of two of the set's
    median. Near-duplicates agree on this key despite their own edits or added boilerplate.

    The probes are the shared tokens among a set's `max_misses` + 1 rarest. Two linked sets always
    have a probe in common: the rarest token they share.
    """
    set_tokens = sets.select("node", "n_shingles", F.explode("tokens").alias("token"))
    frequencies = (
        set_tokens.groupBy("token").agg(F.count("*").alias("n")).filter(F.col("n") > 1)
    )
    rarest_first = F.sort_array(F.collect_list(F.struct("n", "token"))).alias("shared")
    ranked = set_tokens.join(hide_partitioning(frequencies), "token").repartition(
        "node"
    )
    ranked = ranked.groupBy("node", "n_shingles").agg(rarest_first)

    n_exclusive = F.col("n_shingles") - F.size("shared")
    median = F.get("shared", F.shiftright(F.size("shared"), 1)).n
    near_median = F.filter(
        "shared", lambda entry: entry.n.between(median / 2, median * 2)
    )
    n_probes = (rule.max_misses() + 1 - n_exclusive).cast("int")
    return ranked.filter(n_exclusive <= rule.max_misses()).select(
        "node",
        n_exclusive.alias("n_private"),
        F.array_min(near_median.token).alias("group"),
        F.slice("shared.token", 1, n_probes).alias("probes"),
    )


def _assign_candidate_groups(
    assignments: DataFrame, sets: DataFrame, rule: JaccardSettings
) -> DataFrame:
    """Assign each set its comparison buckets: its own group and any that pass the overlap bound.

    If two linked sets are in different groups, only one needs to be added to the other's group.
    """
    probes = assignments.select(
        "node", F.col("group").alias("home"), F.explode("probes").alias("token")
    )
    probed_groups = probes.select("token", F.col("home").alias("group")).distinct()
    probe_matches = probes.join(probed_groups, "token").filter(
        F.col("group") < F.col("home")
    )
    candidates = materialize(probe_matches.select("node", "group").distinct())

    token = F.explode("tokens").alias("token")
    group_members = assignments.join(
        candidates.select("group").distinct(), "group"
    ).join(sets, "node")
    matrix = hide_partitioning(group_members.select("group", token).distinct())
    candidate_tokens = candidates.join(sets, "node").select(
        "node", "n_shingles", "group", token
    )
    bounds = (
        candidate_tokens.join(matrix, ["group", "token"])
        .groupBy("node", "n_shingles", "group")
        .count()
    )
    qualifying_pairs = bounds.filter(
        F.col("n_shingles") - F.col("count") <= rule.max_misses()
    )

    extra_groups = qualifying_pairs.groupBy("node").agg(
        F.collect_list("group").alias("visited")
    )
    return (
        sets.join(assignments, "node")
        .join(extra_groups, "node", "left")
        .select(
            "node",
            F.array_append(F.coalesce("visited", F.array()), F.col("group")).alias(
                "buckets"
            ),
            F.col("n_private").alias("oddness"),
            F.col("n_shingles").alias("size"),
            F.col("tokens").alias("content"),
        )
    )


def _build_jaccard_predicate(
    rule: JaccardSettings, contents: pa.Array
) -> SimilarityPredicate:
    """Build a predicate that tests whether sets in a cell meet the Jaccard threshold.

    Pairwise overlaps are precomputed as products of binary matrices over the shared tokens.
    """
    offsets = contents.offsets.to_numpy()
    sizes, (numerator, denominator) = np.diff(offsets).astype(np.int64), rule.ratio
    codes = contents.flatten().dictionary_encode().indices.to_numpy()
    is_shared = np.bincount(codes) > 1
    rows = offsets_to_row_indices(offsets)
    columns = np.cumsum(is_shared)[codes] - 1
    rows = rows[is_shared[codes]]
    columns = columns[is_shared[codes]]

    overlaps = np.zeros((len(sizes), len(sizes)), np.int64)
    n_columns = int(is_shared.sum())
    width = max(1, MAX_MATRIX_CELLS // len(sizes))
    for start in range(0, n_columns, width):
        in_block = (columns >= start) & (columns < start + width)
        block = np.zeros((len(sizes), min(width, n_columns - start)), np.float32)
        block[rows[in_block], columns[in_block] - start] = 1
        overlaps += (block @ block.T).astype(np.int64)
    is_linked = denominator * overlaps >= numerator * (
        sizes[:, None] + sizes - overlaps
    )
    return lambda idx, other_indices: is_linked[idx, other_indices]


def _with_link_counts(
    summaries: DataFrame, bucketed_sets: DataFrame, rule: JaccardSettings
) -> DataFrame:
    """Add `n_links`, the number of other rows directly linked to each row.

    Sets are only added to groups with a smaller key than their own, so each pair is compared in
    just one of its two home groups.
    """
    sets = summaries.filter(F.col("n_shingles") > 0).groupBy("node")
    weights = materialize(sets.agg(F.count("*").alias("weight")))
    similar_counts = count_similar(
        bucketed_sets.join(weights, "node"), partial(_build_jaccard_predicate, rule)
    )
    n_links = (F.col("weight") - 1 + F.zeroifnull("n_similar")).alias("n_links")
    link_counts = materialize(
        weights.join(similar_counts, "node", "left").select("node", n_links)
    )
    return summaries.join(link_counts, "node", "left").fillna({"n_links": 0})


def _label_components(summaries: DataFrame, components: DataFrame) -> DataFrame:
    """Label rows with their component's smallest id and size, and flag the first by document key."""
    node_id = F.when(F.col("n_shingles") > 0, F.col("node")).otherwise(
        F.xxhash64(*DOCUMENT_KEY)
    )
    rows = (
        summaries.drop("witnesses")
        .withColumn("node", node_id)
        .join(components, "node", "left")
    )
    rows = rows.withColumn("root", F.coalesce("root", "node"))
    component_stats = rows.groupBy("root").agg(
        F.min("doc_id").alias("component_id"),
        F.count("*").alias("component_size"),
        F.min(F.struct(*DOCUMENT_KEY)).alias("first"),
    )
    labelled = rows.join(hide_partitioning(component_stats), "root")
    is_first = F.struct(*DOCUMENT_KEY) == F.col("first")
    return labelled.withColumn("is_first", is_first).drop("node", "root", "first")

"""Compare executor-side array helpers with plain Python implementations on synthetic input."""

import math
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfrank.llm.columnar import (
    SPLIT_AT_SPACE,
    WordCache,
    lengths_to_offsets,
    word_hashes,
)
from shelfrank.llm.cross_polytope import CrossPolytopeHash
from shelfrank.llm.lattice import Lattice, PieceTrie
from shelfrank.llm.linking import find_component_roots
from shelfrank.llm.mixing import poisson_quantiles
from shelfrank.llm.simhash import (
    edit_distance,
    edit_distance_upper_bound,
    simhashes,
    weighted_simhashes,
    is_within_edit_distance,
)
from shelfrank.llm.tokenizing import TextEncoder, resolve_vocabulary_path
from tests.llm.corpora import connected_components

EDGE_CASE_CHARS = [*"aAbsé1 \n\t\r.'-\x00\x1c\x85\xa0\u2003\u3000я漢😀"]
EDGE_CASE_CHARS += ["'ll", "  ", "<|endoftext|>", "abcdefgh"]
text_lists = st.lists(
    st.lists(st.sampled_from(EDGE_CASE_CHARS) | st.characters(codec="utf-8")).map(
        "".join
    )
)
no_deadline = settings(deadline=None)


@no_deadline
@given(text_lists)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    hashes, offsets = word_hashes(pa.array(["cut off", *texts])[1:], SPLIT_AT_SPACE)
    words = [re.findall(rb"\S+", text.encode().lower()) for text in texts]
    assert np.diff(offsets).tolist() == list(map(len, words))
    flat_words = sum(words, [])
    assert len(set(zip(flat_words, hashes))) == len(set(flat_words)) == len(set(hashes))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(name):
    path = resolve_vocabulary_path(name)
    encoder = TextEncoder(path)
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True

    @settings(no_deadline, max_examples=300)
    @given(text_lists)
    def assert_token_ids_match(texts):
        token_ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        for i, text in enumerate(texts):
            expected = tokenizer.encode(text, add_special_tokens=False).ids
            assert token_ids[offsets[i] : offsets[i + 1]].tolist() == expected

    assert_token_ids_match()


def test_full_cache_still_returns_a_value_for_every_word():
    cache, cache_misses = WordCache(capacity=3), []

    def to_uppercase(words):
        cache_misses.extend(words.to_pylist())
        return pa.array([word.upper() for word in words.to_pylist()], pa.string())

    for _ in range(2):
        assert cache.lookup(pa.array(list("abacd")), to_uppercase).to_pylist() == list(
            "ABACD"
        )
    assert cache_misses == list("abcdcd")


@no_deadline
@given(st.text("abc", max_size=90), st.text("abc", max_size=90))
def test_edit_distance_matches_dynamic_programming_reference(left, right):
    row = list(range(len(right) + 1))
    for left_char in left:
        prev_row, row = row, [row[0] + 1]
        for i, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[i + 1] + 1,
                    prev_row[i] + (left_char != right_char),
                )
            )
    assert {edit_distance(left, right, height) for height in (1, 2, 7, 4_096)} == {
        row[-1]
    }


@settings(deadline=None, max_examples=500)
@given(st.text("abc"), st.text("abcd"), st.text("abc"))
def test_threshold_check_matches_edit_distance_at_every_limit(prefix, shared, suffix):
    left, right = prefix + shared, shared + suffix
    limits = range(len(left + right) + 1)
    distance = edit_distance(left, right)
    assert [
        limit for limit in limits if is_within_edit_distance(left, right, limit)
    ] == [*limits[distance:]]


def test_greedy_alignment_recovers_after_scattered_edits():
    left = list(range(100))
    right = [*left[:10], *left[13:40], -1, -2, *left[40:70], -3, *left[71:], -4]
    assert (
        edit_distance_upper_bound(left, right)
        == edit_distance_upper_bound(right, left)
        == edit_distance(left, right)
        == 7
    )


@pytest.mark.parametrize("size", [40, 1_000])
def test_simhash_distance_is_proportional_to_angle_between_word_sets(size):
    words = np.random.default_rng(size).integers(0, 2**64, 2 * size, np.uint64)
    shifts = [0, size // 20, size // 2, size]
    rows = [words[:size][::-1], *(words[shift : shift + size] for shift in shifts)]
    hashes = simhashes(
        np.concatenate(rows), lengths_to_offsets(np.full(len(rows), size)), n_bytes=512
    )
    reference_bits, *shifted_set_bits = np.unpackbits(hashes, axis=1)
    for shift, bits in zip(shifts, shifted_set_bits):
        angle = math.acos(1 - shift / size)
        assert (reference_bits != bits).mean() == pytest.approx(
            angle / math.pi, abs=0.03
        )
    assert reference_bits.mean() == pytest.approx(0.5, abs=0.03)


@pytest.mark.parametrize("size", [20, 60, 5_000])
def test_weighted_simhash_is_more_robust_to_edits_than_unweighted(size):
    def compute_hashes(rows, hash_fn=weighted_simhashes):
        return hash_fn(
            rows.ravel(),
            lengths_to_offsets(np.full(len(rows), rows.shape[1])),
            n_bytes=36,
        )

    def changed_byte_fraction(hash_fn):
        shortened = np.delete(rows, slice(10, None, 20), axis=1)
        return (
            compute_hashes(rows, hash_fn) != compute_hashes(shortened, hash_fn)
        ).mean()

    rows = np.random.default_rng(size).integers(0, 2**64, (100, size), np.uint64)
    hashes = compute_hashes(rows)
    assert (hashes[7] == compute_hashes(rows[7:8])).all()
    assert (
        changed_byte_fraction(weighted_simhashes) < changed_byte_fraction(simhashes) / 2
    )
    assert (hashes[1:] == hashes[:-1]).mean() < 0.01


@no_deadline
@given(st.lists(st.tuples(st.integers(0, 11), st.integers(0, 11))))
def test_component_roots_match_connected_components(edges):
    def is_similar(node, candidates):
        return np.array(
            [
                (node, candidate) in edges or (candidate, node) in edges
                for candidate in candidates
            ]
        )

    expected = connected_components(list(range(12)), edges)
    assert find_component_roots(12, is_similar).tolist() == [
        min(expected[node]) for node in range(12)
    ]


def test_lattice_sums_over_all_segmentations():
    pieces = [bytes([byte]) for byte in range(256)]
    pieces += [b" a", b"ab", b"aba", b"ba", b" abab", b"b\n"]
    probs = np.random.default_rng(0).dirichlet(np.ones(len(pieces)))

    def enumerate_segmentations(suffix):
        prefix_ids = [i for i, piece in enumerate(pieces) if suffix.startswith(piece)]
        paths = [
            [i, *tail]
            for i in prefix_ids
            for tail in enumerate_segmentations(suffix[len(pieces[i]) :])
        ]
        return paths if suffix else [[]]

    words = [b"ababa", b"b", "bäab".encode(), b"abab"]
    counts = np.array([2, 1, 1, 5])
    likelihoods = []
    expected_counts = np.zeros(len(pieces))
    for word, count in zip(words, counts):
        paths = enumerate_segmentations(b" " + word)
        likelihoods.append(sum(probs[path].prod() for path in paths))
        for path in paths:
            np.add.at(
                expected_counts, path, count * probs[path].prod() / likelihoods[-1]
            )

    lattice = Lattice(pa.array(words), PieceTrie(pieces))
    assert lattice.log_likelihoods(np.log(probs)) == pytest.approx(np.log(likelihoods))
    assert lattice.expected_counts(np.log(probs), counts) == pytest.approx(
        expected_counts
    )


def test_rotations_preserve_angles_and_probes_are_ordered_nearest_first():
    vectors = np.random.default_rng(0).normal(size=(5, 20))
    hasher = CrossPolytopeHash(dimensions=20, bits=8, n_tables=2, seed=1)
    rotated = hasher.rotate(vectors)[:, 1]
    assert rotated[:, 0] @ rotated[:, 0].T == pytest.approx(vectors @ vectors.T)

    # 256 buckets: 64 vertices of a full 32-dimensional cross-polytope times 4 of a two-axis one.
    full, partial = (
        np.hstack([axes, -axes]) for axes in (rotated[:, 0], rotated[:, 1, :2])
    )
    bucket_scores = (full[:, :, None] + partial[:, None, :]).reshape(5, 256)
    expected_probes = 256 + np.argsort(-bucket_scores)
    for n_probes in (1, 9, 256):
        assert (
            hasher.probes(vectors, n_probes)[:, 1] == expected_probes[:, :n_probes]
        ).all()


@pytest.mark.parametrize("mean", [0.0, 0.01, 1.0, 7.5, 5_000.0])
def test_poisson_quantiles_match_expected_distribution(mean):
    probs = (np.arange(100_000) + 0.5) / 100_000
    counts = poisson_quantiles(
        pa.array(probs), pa.array(np.full(len(probs), mean))
    ).to_numpy()
    assert (counts == 0).mean() == pytest.approx(math.exp(-mean), abs=1e-4)
    assert (counts.mean(), counts.var()) == pytest.approx((mean, mean), rel=0.01)

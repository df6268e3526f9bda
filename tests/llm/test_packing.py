"""Packed pieces reassemble into each document's token ids and fill sequences without gaps."""

import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from shelfrank.llm.packing import assemble_sequences, pack_documents
from shelfrank.llm.queries import TRAINING_TOKENIZER, packed_pieces
from shelfrank.llm.tokenizing import resolve_vocabulary_path
from tests.llm.corpora import (
    make_documents,
    edge_case_documents,
    random_text,
    read_sample_rows,
)
from tests.support import get_sample_tables_path


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(TRAINING_TOKENIZER))
    return lambda text: (*tokenizer.encode(text or "", add_special_tokens=False).ids, 0)


def pack(spark, rows, sequence_length):
    return pack_documents(
        make_documents(spark, rows),
        resolve_vocabulary_path(TRAINING_TOKENIZER),
        sequence_length,
    )


def sort_and_check_coverage(pieces, sequence_length):
    """Return the pieces in order, asserting they cover the sequences without gaps or overlaps."""
    pieces = sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset))
    position = 0
    for piece in pieces:
        assert (piece.sequence_id, piece.offset) == divmod(position, sequence_length)
        assert 0 < piece.length <= sequence_length - piece.offset
        position += piece.length
    return pieces


def test_every_token_of_edge_case_documents_is_packed_exactly_once(spark, ids_of):
    rows = edge_case_documents() + [(i, random_text(i, i)) for i in range(40)]
    reassembled = []
    for piece in sort_and_check_coverage(pack(spark, rows, 100).collect(), 100):
        if piece.start == 0:
            reassembled.append((piece.doc_id, piece.doc_tokens, []))
        doc_id, _, token_ids = reassembled[-1]
        assert (piece.doc_id, piece.start) == (doc_id, len(token_ids))
        token_ids.extend(np.frombuffer(piece.ids, "<u4").tolist())
    assert all(n_tokens == len(token_ids) for _, n_tokens, token_ids in reassembled)
    actual = Counter((doc_id, tuple(token_ids)) for doc_id, _, token_ids in reassembled)
    assert actual == Counter((row[0], ids_of(row[1])) for row in rows)


@pytest.mark.parametrize("n_words, padding", [(10, 5), (11, 0)])
def test_last_sequence_is_padded_unless_length_is_power_of_two(
    spark, ids_of, n_words, padding
):
    text = " the" * n_words
    full_seq, partial_seq = sorted(
        assemble_sequences(pack(spark, [(7, text)], 8), 8, pad_id=9).collect()
    )
    assert (*full_seq.ids, *partial_seq.ids) == ids_of(text) + (9,) * padding
    assert full_seq.boundaries + partial_seq.boundaries == [
        (0, 8, 7, 0),
        (0, partial_seq.n_tokens, 7, 8),
    ]


def test_empty_input_returns_no_sequences(spark):
    assert assemble_sequences(pack(spark, [], 8), 8).collect() == []


def test_sample_corpus_is_packed_with_correct_checksums(spark, ids_of):
    token_ids = {
        row["doc_id"]: ids_of(row["text"])
        for row in read_sample_rows("documents", "sf0.001")
    }
    pieces = sort_and_check_coverage(
        packed_pieces(spark, get_sample_tables_path()).collect(), 1024
    )
    assert sum(piece.length for piece in pieces) == sum(map(len, token_ids.values()))
    for piece in pieces:
        expected = np.array(
            token_ids[piece.doc_id][piece.start :][: piece.length], "<u4"
        )
        assert (piece.ids_crc32, piece.doc_tokens) == (
            zlib.crc32(expected),
            len(token_ids[piece.doc_id]),
        )

"""Fast tokenization from a `tokenizers` file, caching token ids to avoid re-encoding words."""

import json
import os
from codecs import charmap_decode
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from shelfrank.llm.columnar import (
    SPACE,
    WordCache,
    binary_column,
    get_bytes_and_offsets,
)

# Words the byte-level regex never splits: Latin, Greek or Cyrillic letters after an optional space.
PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-žΑ-ΡΣ-ωЀ-џ]+$"
# Bytes that can start a whitespace character: ASCII controls, the space, and the UTF-8 lead
# bytes of U+0085, U+00A0, U+1680, U+2000 to U+205F and U+3000.
IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(SPACE + 1), 0xC2, 0xE1, 0xE2, 0xE3]
)
# A byte-level vocabulary maps visible bytes to Latin-1 and the rest to code points from U+0100.
INVISIBLE_BYTES = [
    byte for byte in range(256) if byte == SPACE or not chr(byte).isprintable()
]
BYTE_TO_UNICODE = "".join(
    chr(0x100 + INVISIBLE_BYTES.index(byte) if byte in INVISIBLE_BYTES else byte)
    for byte in range(256)
)


def resolve_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to $TOKENIZER_DIR."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return str(Path(folder, name))


class TextEncoder:
    """Encoder that produces the tokenizer's exact ids, treating special tokens as ordinary text.

    The tokenizer file is read on the driver and its contents are broadcast to the executors.
    """

    def __init__(self, tokenizer_file: str):
        self.definition = Path(tokenizer_file).read_text(encoding="utf-8")
        self.n_ids = Tokenizer.from_str(self.definition).get_vocab_size()
        self.encodes_words_alone = _uses_byte_level_pretokenizer(
            json.loads(self.definition)
        )
        self.memo = WordCache()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets."""
        if not self.encodes_words_alone:
            ids = pa.array(
                map(self._encode_text, texts.to_pylist()), pa.list_(pa.uint32())
            )
            return ids.values.to_numpy(), ids.offsets.to_numpy()
        data, offsets = get_bytes_and_offsets(texts)
        boundaries = _find_word_boundaries(data, offsets)
        ids = self.memo.lookup(binary_column(data, boundaries), self._encode_words)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(boundaries, offsets)],
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _encode_text(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode each word. Plain words skip pre-tokenization, which costs more than BPE merges."""
        tokenize = self._tokenizer.model.tokenize
        plain_mask = pc.match_substring_regex(
            words.view(pa.string()), PLAIN_WORD_PATTERN
        ).to_pylist()
        ids = [
            (
                [
                    token.id
                    for token in tokenize(
                        charmap_decode(word, "strict", BYTE_TO_UNICODE)[0]
                    )
                ]
                if is_plain
                else self._encode_text(word.decode())
            )
            for word, is_plain in zip(words.to_pylist(), plain_mask)
        ]
        return pa.array(ids, pa.list_(pa.uint32()))


def _uses_byte_level_pretokenizer(definition: dict) -> bool:
    """Return whether the tokenizer first splits raw text with the standard byte-level regex."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and all(token["special"] for token in definition["added_tokens"])
    )


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the offsets where the byte-level regex always splits, regardless of context.

    These are text boundaries, ASCII non-letters after an ASCII letter, and spaces before a word.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    spaces = np.flatnonzero(data[:-1] == SPACE)
    is_boundary[
        spaces[~IS_WHITESPACE_LEAD_BYTE[data[spaces + 1]] & ~is_boundary[spaces + 1]]
    ] = True
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    return np.flatnonzero(is_boundary)

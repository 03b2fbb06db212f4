"""Pre-tokenize texts into the words that byte-level tokenizers encode independently.

Splitting with a regular expression would be slower than the encoding itself. The pattern depends only on each
character's class and its neighbours, so finding word boundaries is vectorized over the whole batch.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import regex

from cupel.llm.texts import TextBatch

# The GPT-2 pre-tokenization pattern, and the contraction suffixes that it keeps attached to their apostrophe.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTION_SUFFIXES = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

_OTHER, _LETTER, _NUMBER, _SPACE, _END = range(5)


def build_character_classes() -> np.ndarray:
    """Build a lookup table from Unicode code point to character class."""
    characters = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    char_classes = np.full(len(characters), _OTHER, np.uint8)
    for char_class, pattern in (
        (_LETTER, r"\p{L}+"),
        (_NUMBER, r"\p{N}+"),
        (_SPACE, r"\s+"),
    ):
        for match in regex.finditer(pattern, characters):
            char_classes[match.start() : match.end()] = char_class
    return char_classes


def split_words(
    column: pa.Array, char_classes: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return all ``SPLIT_PATTERN`` matches in order as a flat binary array, and the match count per text."""
    texts = TextBatch(column)
    data = np.frombuffer(texts.data, np.uint8)
    byte_classes = _classify_bytes(texts, char_classes)
    is_start = np.diff(byte_classes, prepend=np.uint8(_END)) != 0

    # Split off the last whitespace character before a word, and attach it to the word if it is a plain space.
    last_spaces = np.flatnonzero(
        (byte_classes[:-1] == _SPACE) & (byte_classes[1:] < _SPACE)
    )
    is_start[last_spaces + 1] = data[last_spaces] != ord(" ")
    for _ in range(2):
        last_spaces -= data[last_spaces] & 0xC0 == 0x80
    is_start[last_spaces] = True

    apostrophes = np.flatnonzero(is_start & (data == ord("'")))
    next_bytes = texts.numbers("<u2")[apostrophes + 1]
    for suffix in _CONTRACTION_SUFFIXES:
        contractions = apostrophes[
            next_bytes & 256 ** len(suffix) - 1 == int.from_bytes(suffix, "little")
        ]
        is_start[contractions + 1], is_start[contractions + 1 + len(suffix)] = (
            False,
            True,
        )

    is_text = byte_classes != _END
    offsets = np.append(np.flatnonzero(is_start[is_text]), texts.sizes.sum()).astype(
        np.int32
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data[is_text])]
    words = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
    return words, np.diff(
        np.searchsorted(offsets, texts.offsets - np.arange(len(texts) + 1))
    )


def _classify_bytes(texts: TextBatch, char_classes: np.ndarray) -> np.ndarray:
    """Label each byte with the class of the character it belongs to."""
    byte_classes = np.frombuffer(
        texts.data.translate(char_classes[:256].tobytes()), np.uint8
    ).copy()
    data = np.frombuffer(texts.data, np.uint8)
    non_ascii = np.flatnonzero(data > 127)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    byte_classes[non_ascii] = char_classes[code_points][
        np.cumsum(data[non_ascii] >= 0xC0) - 1
    ]
    byte_classes[texts.offsets[1:] - 1] = _END
    return byte_classes

"""A batch of texts as one byte string, so that tasks find and hash all its words at once."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cupel.llm.arrays import (
    GOLDEN,
    to_list_array,
    covered,
    segment_sum,
    mix64,
    sizes_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    find_run_starts,
)
from cupel.llm.workers import MemoryReleasingTask

# Tasks work through their rows in pieces of about this size, which bounds their memory and suits the CPU's cache.
CHUNK_BYTES = 1 << 20

PREFIX_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)


def make_byte_class(members: Iterable[int]) -> bytes:
    """Make a translation table that turns the given bytes into 1 and all others into 0."""
    members = set(members)
    return bytes(value in members for value in range(256))


NOT_SPACE = make_byte_class(
    value for value in range(256) if not bytes([value]).isspace()
)
# ASCII letters and digits, and every other script.
ALPHANUMERIC = make_byte_class(
    value for value in range(256) if value > 127 or bytes([value]).isalnum()
)


class TextBatch:
    """Texts in UTF-8, laid end to end in ``data``, each followed by a line feed. Null is empty.

    With ``lower``, A to Z become a to z.
    """

    def __init__(self, column: pa.Array | pa.ChunkedArray, lower: bool = False):
        values = pa.chunked_array(column).cast(pa.large_binary()).fill_null(b"")
        ended = to_list_array(
            pa.concat_arrays([*values.chunks, pa.array([b""], values.type)]),
            [len(values) + 1],
        )
        data = pc.binary_join(ended, pa.scalar(b"\n", values.type))[0].as_py()
        self.data = data.lower() if lower else data
        self.sizes = pc.binary_length(values).to_numpy()
        self.offsets = sizes_to_offsets(self.sizes + 1)

    def __len__(self) -> int:
        return len(self.sizes)

    def marks(self, members: bytes) -> np.ndarray:
        """Tell of every byte whether it is in a ``byte_class``."""
        return np.frombuffer(self.data.translate(members), bool)

    def numbers(self, dtype: str = "<u8", padding: bytes = b"\0") -> np.ndarray:
        """Read a number at every byte, from it and the bytes that follow."""
        return np.ndarray(len(self.data), dtype, self.data + padding * 8, strides=(1,))

    def owners(self, places: np.ndarray) -> np.ndarray:
        """Give the number of the text that each place in ``data`` belongs to."""
        return np.searchsorted(self.offsets, places, side="right") - 1

    def hash_spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash all bytes of each span of ``data`` to 64 bits."""
        eights, sizes = self.numbers(), ends - starts
        hashes = mix64(
            eights[starts] & PREFIX_BYTE_MASKS[np.minimum(sizes, 8)]
        ) + sizes.view(np.uint64)
        long = np.flatnonzero(sizes > 8)
        further = (sizes[long] - 1) // 8
        spans = np.repeat(long, further)
        steps = 8 * concat_ranges(1, further)
        parts = (
            eights[starts[spans] + steps]
            & PREFIX_BYTE_MASKS[np.minimum(sizes[spans] - steps, 8)]
        )
        placed = mix64(parts + steps.view(np.uint64) * np.uint64(GOLDEN))
        hashes[long] += segment_sum(placed, sizes_to_offsets(further), np.uint64)
        return mix64(hashes)

    def without(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the bytes of each text that lie in none of the spans of ``data``."""
        kept = ~covered(starts, ends, len(self.data))
        kept[self.offsets[1:] - 1] = False
        offsets = sizes_to_offsets(segment_sum(kept, self.offsets)).astype(np.int32)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.frombuffer(self.data, np.uint8)[kept]),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)


class WordSpans:
    """The maximal runs of one ``byte_class`` in a batch of texts, numbered across the batch."""

    def __init__(self, texts: TextBatch, members: bytes = NOT_SPACE):
        edges = np.flatnonzero(np.diff(texts.marks(members), prepend=False))
        self.starts = edges[0::2].copy()
        self.ends = edges[1::2].copy()
        self.hashes = texts.hash_spans(self.starts, self.ends)
        self.offsets = np.searchsorted(self.starts, texts.offsets)
        self.counts = np.diff(self.offsets)
        self.owners = offsets_to_parent_indices(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def window_starts(self, size: int) -> np.ndarray:
        """Give the words from which ``size`` consecutive words fit into their text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - size + 1, 0))

    def window_hashes(self, size: int) -> np.ndarray:
        """Hash the ``size`` words from every word on. Only the values at ``window_starts`` mean anything."""
        hashes = self.hashes.copy()
        for step in range(1, min(size, len(hashes))):
            hashes *= np.uint64(GOLDEN)
            hashes[:-step] += self.hashes[step:]
        return hashes


def iter_chunk_slices(
    texts: pa.Array, piece_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Cut a batch between texts into pieces of about ``piece_bytes``. A longer text stays whole."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + 1
    starts = find_run_starts(sizes_to_offsets(sizes)[:-1] // piece_bytes).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def annotate(
    docs: DataFrame, describe: Callable[[pa.Array], Sequence], columns: str
) -> DataFrame:
    """Add ``columns``, given as DDL, which ``describe`` computes from each Arrow batch of texts. Nothing shuffles."""
    struct = StructType.fromDDL(columns)
    schema = to_arrow_schema(struct)
    task = MemoryReleasingTask(describe)

    @arrow_udf(struct)
    def describe_texts(texts: pa.Array) -> pa.Array:
        parts = [
            pa.record_batch(list(task(texts[piece])), schema=schema)
            for piece in iter_chunk_slices(texts)
        ]
        return pa.Table.from_batches(parts, schema).to_struct_array().combine_chunks()

    described = describe_texts(col("text").cast("string"))
    return docs.withColumns({name: described[name] for name in struct.names})

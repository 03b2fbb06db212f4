"""Byte-level byte-pair encoding (BPE) and decoding with Spark higher-order functions.

Spark applies the ranked merges to the bytes of distinct words. The most frequent words in the corpus are encoded once
and read by every task, so each batch of texts only encodes its remaining words and the texts are never shuffled.

Merge ranks are embedded as a literal. Spark map lookups are linear scans, so the literal is an array of small maps.
"""

from __future__ import annotations

import base64
import json
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    array_position,
    arrow_udf,
    coalesce,
    col,
    concat,
    floor,
    from_json,
    get,
    length,
    lit,
    log2,
    replace,
    shiftleft,
    shiftright,
    split,
    transform,
    trim,
    when,
)

from cupel.llm.arrays import to_list_array, flatten_list_array, sizes_to_offsets
from cupel.llm.steps import arrow_storage, store
from cupel.llm.texts import TextBatch, iter_chunk_slices
from cupel.llm.word_split import build_character_classes, split_words
from cupel.llm.workers import MemoryReleasingTask
from cupel.session import changed_settings

# Max word count and bytes per word for the lookup table that every task loads: about 20 MB, never above 100 MB.
COMMON_WORDS, _COMMON_WORD_BYTES = 1 << 19, 32

_BATCH_BYTES = 2 << 20
_NUM_MERGE_MAPS = 12289
_ID_BITS = 20
_NO_RANK = (1 << _ID_BITS) - 1
# Words with more tokens than this merge all occurrences of their lowest-ranked pair in one step.
_LONG_WORD_THRESHOLD = 48
# The session retains the string of every executed plan. Truncate it, or it would include all the merge ranks.
_PLAN_STRING_LIMIT_CONF = {"spark.sql.maxPlanStringLength": "16k"}
_ENCODED_SCHEMA = "doc_id long, token_ids array<int>, packed_ids binary"
_BATCH_SCHEMA = """
    doc_ids array<long>, word_counts array<long>, word_numbers binary, common_words binary,
    rare_words array<array<int>>
"""


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: the bytes of each token id and the merged id of each pair. Lower ids merge first."""

    tokens: list[bytes]
    merges: dict[tuple[int, int], int]

    @classmethod
    def read(cls, path: str | Path) -> Vocabulary:
        """Read a tiktoken rank file, where each line holds a base64-encoded token and its id."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls.of(
            {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}
        )

    @classmethod
    def of(cls, ranks: dict[bytes, int]) -> Vocabulary:
        """Recover the merges from the ranks. Every token must be a single byte or a merge of two earlier tokens."""
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        if max(ranks.values()) >= _NO_RANK:
            raise ValueError(f"ids have to be below {_NO_RANK}")
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        merges = {
            _find_last_merge(token, ranks): rank
            for token, rank in ranks.items()
            if len(token) > 1
        }
        return cls(
            [tokens_by_id.get(rank, b"") for rank in range(max(tokens_by_id) + 1)],
            merges,
        )


def _find_last_merge(token: bytes, ranks: dict[bytes, int]) -> tuple[int, int]:
    parts = [bytes([value]) for value in token]
    token_rank = ranks[token]
    while len(parts) > 2:
        rank, idx = min(
            (ranks.get(left + right, token_rank), idx)
            for idx, (left, right) in enumerate(pairwise(parts))
        )
        if rank >= token_rank:
            raise ValueError(f"{token!r} does not merge from two earlier tokens")
        parts[idx : idx + 2] = [parts[idx] + parts[idx + 1]]
    return ranks[parts[0]], ranks[parts[1]]


def encode_texts(
    docs: DataFrame, vocabulary: Vocabulary, common_words: int = COMMON_WORDS
) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``token_ids`` and ``packed_ids`` (the ids as little-endian uint32).

    Each match of ``word_split.SPLIT_PATTERN`` is encoded independently, with no special tokens. Null text yields no
    tokens, and null or duplicate document ids are passed through. ``common_words`` caps the number of pre-encoded
    words and does not affect the result.
    """
    texts = docs.select(col("doc_id").cast("long"), col("text").cast("string")).toDF(
        "doc_id", "text"
    )
    encode = make_word_encoder(vocabulary)
    word_bytes = arrow_udf(_to_byte_arrays, "array<int>")("word")
    common_df = _find_common_words(texts, common_words).withColumn("bytes", word_bytes)
    with changed_settings(docs.sparkSession, _PLAN_STRING_LIMIT_CONF):
        common_files = store(
            common_df.select("word", encode(col("bytes")).alias("ids"))
        ).inputFiles()
    batches = texts.mapInArrow(
        MemoryReleasingTask(partial(_dictionary_encode_words, common_files)),
        _BATCH_SCHEMA,
    )
    encoded = batches.withColumn("rare_words", transform("rare_words", encode))
    return encoded.mapInArrow(
        MemoryReleasingTask(partial(_assemble_token_ids, common_files)), _ENCODED_SCHEMA
    )


def make_word_encoder(vocabulary: Vocabulary) -> Callable[[Column], Column]:
    """Return a function that encodes an array of byte values by repeatedly merging the lowest-ranked pair."""
    buckets: list[dict[int, int]] = [{} for _ in range(_NUM_MERGE_MAPS)]
    for (left, right), rank in vocabulary.merges.items():
        buckets[(left << _ID_BITS | right) % _NUM_MERGE_MAPS][
            left << _ID_BITS | right
        ] = (rank << _ID_BITS | left)
    rank_map = _build_large_literal(buckets, "array<map<string, long>>").cast(
        "array<map<long, long>>"
    )
    byte_to_id = _build_large_literal(
        [vocabulary.tokens.index(bytes([value])) for value in range(256)], "array<long>"
    )

    def encode(word: Column) -> Column:
        ids = transform(word, lambda value: byte_to_id[value])
        return _evaluate_once(
            rank_map, lambda ranks: _evaluate_once(ids, _BpeMerger(ranks).fold)
        )

    return encode


@dataclass(frozen=True)
class _BpeMerger:
    """The BPE merge loop, expressed as an array aggregation.

    The accumulator has one entry per token: its id in the low bits, and the rank of its pair with the next token in
    the high bits.
    """

    rank_map: Column

    def fold(self, ids: Column) -> Column:
        """Apply all merges. One step per byte is enough, since each merge removes at least one token."""
        merged = aggregate(
            ids, self._ranked(ids), lambda entries, _: self._step(entries)
        )
        return transform(merged, lambda entry: _extract_token_id(entry).cast("int"))

    def _step(self, entries: Column) -> Column:
        def merge(right_idx: Column) -> Column:
            is_long = F.size(entries) > _LONG_WORD_THRESHOLD
            return when(is_long, self._merge_all(entries, right_idx)).otherwise(
                self._merge_one(entries, right_idx)
            )

        min_entry = array_min(entries)
        merged = _evaluate_once(array_position(entries, min_entry).cast("int"), merge)
        return when(min_entry < _NO_RANK << _ID_BITS, merged).otherwise(entries)

    def _merge_one(self, entries: Column, right_idx: Column) -> Column:
        """Merge the token at ``right_idx`` into the preceding token. Only two pairs need new ranks."""
        merged_id = shiftright(entries[right_idx - 1], _ID_BITS)

        def update_entry(entry: Column, idx: Column) -> Column:
            prev_entry = self._entry(_extract_token_id(entry), merged_id)
            merged_entry = self._entry(
                merged_id, _extract_token_id(get(entries, right_idx + 1))
            )
            return (
                when(idx == right_idx - 2, prev_entry)
                .when(idx == right_idx - 1, merged_entry)
                .otherwise(entry)
            )

        return transform(
            F.filter(entries, lambda _, idx: idx != right_idx), update_entry
        )

    def _merge_all(self, entries: Column, right_idx: Column) -> Column:
        """Merge every occurrence of the pair ending at ``right_idx``.

        Uses string replacement, which resolves overlapping occurrences from left to right.
        """

        def serialize(ids: Column) -> Column:
            return concat(
                lit(" "), array_join(ids.cast("array<string>"), "  "), lit(" ")
            )

        left_entry = entries[right_idx - 1]
        pair = array(
            _extract_token_id(left_entry), _extract_token_id(entries[right_idx])
        )
        merged = array(shiftright(left_entry, _ID_BITS))
        replaced = replace(
            serialize(transform(entries, _extract_token_id)),
            serialize(pair),
            serialize(merged),
        )
        return _evaluate_once(
            split(trim(replaced), "  ").cast("array<long>"), self._ranked
        )

    def _ranked(self, ids: Column) -> Column:
        return transform(ids, lambda left, idx: self._entry(left, get(ids, idx + 1)))

    def _entry(self, left: Column, right: Column) -> Column:
        pair_key = shiftleft(left, _ID_BITS).bitwiseOR(right)
        return coalesce(
            self.rank_map[(pair_key % _NUM_MERGE_MAPS).cast("int")][pair_key],
            left.bitwiseOR(_NO_RANK << _ID_BITS),
        )


def _extract_token_id(entry: Column) -> Column:
    return entry.bitwiseAND(_NO_RANK)


def decode(token_ids: Column | str, tokens: Sequence[bytes]) -> Column:
    """Decode ids by concatenating their bytes from ``tokens``. Null input returns null; unknown ids are skipped."""
    lookup = _build_large_literal(
        [base64.b64encode(token).decode() for token in tokens], "array<binary>"
    ).cast("array<string>")
    return array_join(
        transform(token_ids, lambda token_id: get(lookup, token_id)), ""
    ).cast("binary")


def _build_large_literal(values: list, data_type: str) -> Column:
    """Build a large literal from JSON, passed in a single JVM call. The optimizer parses it once."""
    return from_json(lit(json.dumps(values, separators=(",", ":"))), data_type)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` only once however often it is referenced."""
    return transform(array(value), lambda bound: func(bound))[0]


def _to_byte_arrays(words: pa.Array) -> pa.Array:
    values = np.frombuffer(b"".join(words.to_pylist()), np.uint8).astype(np.int32)
    return to_list_array(values, pc.binary_length(words).to_numpy())


def _hash_words(words: pa.Array) -> np.ndarray:
    hashes = np.empty(len(words), np.uint64)
    for chunk in iter_chunk_slices(words):
        batch = TextBatch(words[chunk])
        hashes[chunk] = batch.hash_spans(batch.offsets[:-1], batch.offsets[1:] - 1)
    return hashes


def _find_common_words(texts: DataFrame, max_words: int) -> DataFrame:
    """Return up to ``max_words`` of the most frequent repeated words, taking only whole frequency bands."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        char_classes = build_character_classes()
        for column in (batch["text"] for batch in batches):
            chunk_counts = pa.chunked_array(
                split_words(column[chunk], char_classes)[0].value_counts()
                for chunk in iter_chunk_slices(column)
            )
            by_word = pa.Table.from_struct_array(chunk_counts).group_by(
                "values", use_threads=False
            )
            yield from by_word.aggregate([("counts", "sum")]).rename_columns(
                ["word", "uses"]
            ).to_batches()

    word_counts = texts.select("text").mapInArrow(
        MemoryReleasingTask(count_words), "word binary, uses long"
    )
    short_words = word_counts.where(length("word") <= _COMMON_WORD_BYTES)
    word_bands = store(
        short_words.groupBy("word")
        .agg(floor(8 * log2(F.sum("uses"))).alias("band"))
        .where("band > 0")
    )
    band_counts = sorted(word_bands.groupBy("band").count().collect(), reverse=True)
    top_bands = [
        band
        for (band, _), running_total in zip(
            band_counts, accumulate(size for _, size in band_counts)
        )
        if running_total <= max_words
    ]
    n_partitions = texts.sparkSession.sparkContext.defaultParallelism
    return word_bands.where(col("band").isin(top_bands)).repartition(n_partitions)


def _read_column(files: Sequence[str], name: str, data_type: pa.DataType) -> pa.Array:
    """Read a column of the common-word table directly from shared storage, so no single process has to serve it."""
    chunks = [pa.array([], data_type)]
    for filesystem, path in map(arrow_storage, files):
        with pq.ParquetFile(path, filesystem=filesystem) as file:
            chunks += file.read([name], use_threads=False)[name].cast(data_type).chunks
    return pa.concat_arrays(chunks)


class _WordIndex:
    """An index that looks up words by hash and verifies matches by comparing bytes."""

    def __init__(self, words: pa.Array):
        hashes = _hash_words(words)
        self.words = words
        self.order = np.argsort(hashes).astype(np.int32)
        self.hashes = hashes[self.order]

    def find(self, words: pa.Array) -> np.ndarray:
        """Return each word's position in the indexed array, or -1 if it is not found."""
        if not len(self.words):
            return np.full(len(words), -1, np.int32)
        hashes = _hash_words(words)
        order = np.argsort(hashes)
        indices = np.empty(len(words), np.int32)
        indices[order] = self.order[np.searchsorted(self.hashes[:-1], hashes[order])]
        return np.where(pc.equal(self.words.take(indices), words), indices, -1)


def _dictionary_encode_words(
    common_files: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Dictionary-encode each batch of texts as one row: its distinct words (common first) and each word's index."""
    char_classes = build_character_classes()
    word_index = _WordIndex(_read_column(common_files, "word", pa.binary()))
    for rows in (
        batch[chunk]
        for batch in batches
        for chunk in iter_chunk_slices(batch["text"], _BATCH_BYTES)
    ):
        words, counts = split_words(rows["text"], char_classes)
        encoded = words.dictionary_encode()
        common_indices = word_index.find(encoded.dictionary)
        is_rare = common_indices < 0
        dict_indices = (
            np.where(
                is_rare, np.cumsum(is_rare) + (~is_rare).sum(), np.cumsum(~is_rare)
            ).astype(np.int32)
            - 1
        )
        yield pa.record_batch(
            {
                "doc_ids": to_list_array(rows["doc_id"], [len(rows)]),
                "word_counts": to_list_array(counts, [len(rows)]),
                "word_numbers": [dict_indices[encoded.indices.to_numpy()].tobytes()],
                "common_words": [common_indices[~is_rare].tobytes()],
                "rare_words": to_list_array(
                    _to_byte_arrays(encoded.dictionary.filter(is_rare)), [is_rare.sum()]
                ),
            }
        )


def _assemble_token_ids(
    common_files: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Expand each dictionary-encoded batch into one row of token ids per document."""
    common_ids = _read_column(common_files, "ids", pa.list_(pa.int32()))
    for row in (row for batch in batches for row in batch.to_struct_array()):
        common_indices, dict_indices = (
            np.frombuffer(row[name].as_buffer(), np.int32)
            for name in ("common_words", "word_numbers")
        )
        encodings = pa.concat_arrays(
            [
                common_ids.take(common_indices),
                row["rare_words"].values.cast(common_ids.type),
            ]
        )
        ids, word_offsets = flatten_list_array(encodings.take(dict_indices))
        doc_offsets = word_offsets[
            sizes_to_offsets(row["word_counts"].values.to_numpy())
        ]
        packed = [
            ids[start:end].astype("<u4").tobytes()
            for start, end in pairwise(doc_offsets)
        ]
        columns = {
            "doc_id": row["doc_ids"].values,
            "token_ids": to_list_array(ids, np.diff(doc_offsets)),
            "packed_ids": packed,
        }
        yield pa.record_batch(columns)

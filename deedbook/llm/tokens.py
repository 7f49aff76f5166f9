"""Tokenise documents and split them into chunks that fit a training sequence."""

import json
import os
import re
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from deedbook.llm.arrays import (
    hash_to_buckets,
    expand_counts,
    counts_to_offsets,
    reduce_rows,
    concat_ranges,
)
from deedbook.llm.frames import Columns, map_chunks, whole_text
from deedbook.llm.texts import ByteSpans, TextBatch
from deedbook.operators.spread import estimate_input_bytes

# The per-task word cache uses at most 96 MB. It pays off in tasks that read about TASK_BYTES of input files.
MEMORY_BITS, MEMORY_IDS = 21, 16 << 20
TASK_BYTES = 128 << 20

# Safe for per-word encoding: pre-tokenizers that drop whitespace and split letters from this punctuation, and
# normalisers that never look across either boundary.
_PUNCTUATION = ".,!?;:"
_WORD_END_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WHITESPACE_PRE_TOKENIZERS = (
    {"type": "Whitespace"},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_END_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)
_LOCAL_NORMALISERS = (
    *(
        {"type": name}
        for name in ("NFC", "NFD", "NFKC", "NFKD", "Lowercase", "StripAccents")
    ),
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)


def tokenize_into_chunks(
    docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenise each ``text`` in full, append ``end_id`` and split the result into chunks of at most ``capacity`` ids.

    Returns one row per chunk: ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the document),
    ``length`` and ``ids`` (little-endian unsigned 32-bit integers). A null or empty text yields only ``end_id``. Every
    row is encoded, including duplicates and rows with a null id, and other columns are ignored. ``tokenizer_file`` is
    a ``tokenizers`` library file; its content is shipped with the tasks, so executors do not need access to it.
    """
    encoder = _Encoder(Path(tokenizer_file).read_text(encoding="utf-8"))

    def tokenize_batch(texts: pa.Array, doc_ids: pa.Array) -> Columns:
        ids, counts = encoder(texts)
        ids = np.insert(ids, np.cumsum(counts), end_id).astype("<u4", copy=False)
        row_ids, chunk_indices = expand_counts(counts // capacity + 1)
        lengths = np.minimum(counts[row_ids] + 1 - chunk_indices * capacity, capacity)
        buffers = [
            None,
            pa.py_buffer(4 * counts_to_offsets(lengths).astype(np.int32)),
            pa.py_buffer(ids),
        ]
        return {
            "doc_id": doc_ids.take(row_ids),
            "piece": chunk_indices,
            "start": chunk_indices * capacity,
            "length": lengths,
            "ids": pa.Array.from_buffers(pa.binary(), len(lengths), buffers),
        }

    num_partitions = max(
        docs.sparkSession.sparkContext.defaultParallelism,
        min(estimate_input_bytes(docs) // TASK_BYTES, 1 << 30),
    )
    texts = docs.select(whole_text().alias("text"), "doc_id").coalesce(num_partitions)
    id_type = texts.schema[1].dataType.simpleString()
    return map_chunks(
        texts,
        f"doc_id {id_type}, piece int, start long, length long, ids binary",
        tokenize_batch,
    )


def supports_per_word_encoding(definition: str) -> bool:
    """Return whether encoding word by word is guaranteed to give the same ids as encoding the full text."""
    config = json.loads(definition)
    normaliser = config["normalizer"] or {"normalizers": []}
    pre_tokenizer = config["pre_tokenizer"] or {}
    first, *rest = pre_tokenizer.get("pretokenizers") or [pre_tokenizer]
    is_local = all(
        step in _LOCAL_NORMALISERS
        for step in normaliser.get("normalizers", [normaliser])
    )
    has_multiword_tokens = any(
        re.search(rf"[\s{_PUNCTUATION}]", token["content"])
        for token in config["added_tokens"]
    )
    splits_on_whitespace = first in _WHITESPACE_PRE_TOKENIZERS and all(
        step["type"] == "ByteLevel" for step in rest
    )
    return (
        is_local
        and splits_on_whitespace
        and not has_multiword_tokens
        and not config["model"].get("dropout")
    )


def _split_words_and_punctuation(batch: TextBatch) -> ByteSpans:
    """Split punctuation from words, so that ``word``, ``word,`` and ``word.`` share one cache entry."""
    words = batch.words()
    punctuation_positions = batch.places(_PUNCTUATION.encode())
    splits = punctuation_positions[
        np.strings.isalpha(batch.data[punctuation_positions - 1].view("S1"))
    ]
    starts, ends = (
        np.sort(np.concatenate([bounds, splits]), kind="stable")
        for bounds in (words.starts, words.ends)
    )
    return ByteSpans(starts, ends, np.searchsorted(starts, batch.offsets))


class _Encoder:
    """Encodes texts into a flat array of token ids and a token count per text.

    About 90% of words have already occurred in the same task, so their ids are cached if the tokenizer allows it.
    """

    def __init__(self, definition: str):
        self._definition = definition
        self._by_word = supports_per_word_encoding(definition)
        self._memory: _WordTokenCache | None = None

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Each task has a single core, so the library's threads would only cause contention.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not self._by_word:
            return self._encode(texts.to_pylist())
        if self._memory is None or self._memory.is_full:
            self._memory = _WordTokenCache()
        batch = TextBatch(texts)
        words = _split_words_and_punctuation(batch)
        hashes = batch.hashes(words)
        starts, counts, misses = self._memory.recall(hashes)
        new_hashes, first_indices, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        spans = zip(
            words.starts[misses[first_indices]].tolist(),
            words.ends[misses[first_indices]].tolist(),
        )
        new_ids, new_counts = self._encode(
            [batch.raw[start:end].decode() for start, end in spans]
        )
        starts[misses], counts[misses] = (
            self._memory.add(new_hashes, new_ids, new_counts)[inverse],
            new_counts[inverse],
        )
        return self._memory.ids[concat_ranges(starts, counts)], reduce_rows(
            counts, words.offsets
        )

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        return np.fromiter(chain.from_iterable(ids), np.uint32), np.fromiter(
            map(len, ids), np.int64
        )


class _WordTokenCache:
    """Direct-mapped cache from a word's hash to its token range in ``ids``. A collision evicts the existing entry."""

    def __init__(self):
        self.ids = np.empty(MEMORY_IDS, np.uint32)
        self._slots = np.zeros(
            1 << MEMORY_BITS, [("hash", "u8"), ("start", "i4"), ("count", "i4")]
        )
        self._used = 0

    @property
    def is_full(self) -> bool:
        return self._used > 0.95 * MEMORY_IDS

    def recall(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each word's start and count in ``ids``, and the indices of cache misses, where both are invalid."""
        slots = self._slots.take(hash_to_buckets(hashes, MEMORY_BITS))
        return (
            slots["start"].astype(np.int64),
            slots["count"].astype(np.int64),
            np.flatnonzero(slots["hash"] != hashes),
        )

    def add(
        self, hashes: np.ndarray, ids: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        offsets = self._used + counts_to_offsets(counts)
        if offsets[-1] > len(self.ids):
            self.ids = np.resize(self.ids, offsets[-1])
        self.ids[self._used : offsets[-1]], self._used = ids, offsets[-1]
        entries = np.empty(len(hashes), self._slots.dtype)
        entries["hash"], entries["start"], entries["count"] = (
            hashes,
            offsets[:-1],
            counts,
        )
        self._slots[hash_to_buckets(hashes, MEMORY_BITS)] = entries
        return offsets[:-1]

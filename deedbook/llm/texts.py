"""Text batches stored as flat byte arrays, for vectorized word splitting and hashing without Python loops."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from deedbook.llm.arrays import (
    combine,
    expand_counts,
    counts_to_offsets,
    reduce_rows,
    find_true_runs,
)

# Lookup tables for ``bytes.translate`` that map word bytes to 1. Non-ASCII bytes always count as word bytes.
NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))

_LOW_BYTES = np.array([(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64)


@dataclass(frozen=True)
class ByteSpans:
    """Byte ranges of the words or lines in a batch, with ``offsets`` that group them by text."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return self.ends - self.starts

    @property
    def per_text(self) -> np.ndarray:
        return np.diff(self.offsets)


class TextBatch:
    """Non-null texts concatenated as UTF-8, each terminated by a newline so that no word spans two texts."""

    def __init__(self, texts: pa.Array):
        self.texts = texts.cast(pa.string())
        terminated = pc.binary_join_element_wise(self.texts, "", "\n")
        self.offsets = counts_to_offsets(pc.binary_length(terminated).to_numpy())
        self.raw = (
            terminated.buffers()[2][: self.offsets[-1]].to_pybytes()
            if len(texts)
            else b""
        )
        self.data = np.frombuffer(self.raw, np.uint8)

    def __len__(self) -> int:
        return len(self.texts)

    def translated(self, table: bytes) -> np.ndarray:
        return np.frombuffer(self.raw.translate(table), np.uint8)

    def places(self, characters: bytes) -> np.ndarray:
        """Return the byte positions of all occurrences of the given ASCII characters."""
        return np.flatnonzero(
            self.translated(bytes(byte in characters for byte in range(256))).view(bool)
        )

    def count(self, characters: bytes) -> np.ndarray:
        """Count occurrences of the given ASCII characters in each text."""
        return np.diff(np.searchsorted(self.places(characters), self.offsets)) - (
            b"\n" in characters
        )

    def words(self, word_byte_table: bytes = NOT_SPACE) -> ByteSpans:
        return self._stretches(self.translated(word_byte_table).view(bool))

    def lines(self) -> ByteSpans:
        """Return the spans of non-empty lines."""
        return self._stretches(self.data != ord("\n"))

    def eight_bytes(self, positions: np.ndarray, fold_case: bool = False) -> np.ndarray:
        """Read a little-endian uint64 at each byte position. ``fold_case`` lowercases ASCII letters first."""
        padded = (self.raw.lower() if fold_case else self.raw) + bytes(8)
        return np.ndarray(len(self.raw), "<u8", padded, strides=(1,))[positions]

    def hashes(self, spans: ByteSpans, fold_case: bool = False) -> np.ndarray:
        """Compute a 64-bit hash of each span by summing the hashes of its 8-byte blocks."""

        def hash_blocks(ends: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            return combine(
                self.eight_bytes(ends - remaining, fold_case)
                & _LOW_BYTES.take(remaining, mode="clip"),
                remaining,
            )

        lengths = spans.lengths
        hashes = hash_blocks(spans.ends, lengths)
        long_spans = np.flatnonzero(lengths > 8)
        span_indices, block_indices = expand_counts(lengths[long_spans] - 1 >> 3)
        np.add.at(
            hashes,
            long_spans[span_indices],
            hash_blocks(
                spans.ends[long_spans][span_indices],
                lengths[long_spans][span_indices] - 8 * block_indices - 8,
            ),
        )
        return hashes

    def code_points(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the code points of all texts, including newline terminators, and the offsets of each text."""
        code_points = np.frombuffer(self.raw.decode().encode("utf-32-le"), "<u4")
        return code_points, counts_to_offsets(pc.utf8_length(self.texts).to_numpy() + 1)

    def characters_before(self, positions: np.ndarray) -> np.ndarray:
        """Convert byte positions in the batch to code point offsets within their respective texts."""
        if not len(positions):
            return positions
        text_starts = self.offsets[
            np.searchsorted(self.offsets, positions, "right") - 1
        ]
        continuation_positions = np.flatnonzero(self.data & 0xC0 == 0x80)
        continuation_counts = np.searchsorted(
            continuation_positions, positions
        ) - np.searchsorted(continuation_positions, text_starts)
        return positions - text_starts - continuation_counts

    def _stretches(self, mask: np.ndarray) -> ByteSpans:
        starts, ends = find_true_runs(mask)
        return ByteSpans(starts, ends, np.searchsorted(starts, self.offsets))


def from_code_points(
    code_points: np.ndarray, offsets: np.ndarray, keep_mask: np.ndarray
) -> pa.Array:
    """Rebuild texts from the code points selected by ``keep_mask``. Inverse of :meth:`TextBatch.code_points`."""
    decoded = (
        code_points[keep_mask].astype("<u4", copy=False).tobytes().decode("utf-32-le")
    )
    bounds = counts_to_offsets(reduce_rows(keep_mask, offsets)).tolist()
    return pa.array(
        [decoded[start : end - 1] for start, end in zip(bounds, bounds[1:])],
        pa.string(),
    )

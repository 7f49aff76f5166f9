"""BIO (begin, inside, outside) tagging of secrets with a conditional random field (CRF).

A token is a run of letters and digits. Its features are its shape, the surrounding words, shapes and punctuation, and
its file's extension and resemblance to a config file. Each line is a separate sequence, so a secret never spans a
line break; multiline keys are detected line by line.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from deedbook.llm.arrays import GOLDEN_GAMMA, hash_to_buckets, offsets_to_row_ids
from deedbook.llm.crf import ChainModel, fit_crf
from deedbook.llm.secret_examples import SECRET_NAMES, Example
from deedbook.llm.texts import ALPHANUMERIC, ByteSpans, TextBatch

OUTSIDE, BEGIN, INSIDE = range(3)
_TEMPLATE_BITS = 15
_EXTENSION = r"(?s)^(?:.*\.(\w+)|.*)$"
_LENGTH_BIN_EDGES = (2, 3, 5, 8, 12, 16, 20, 32)
_LENGTH_CLASSES = np.searchsorted(
    _LENGTH_BIN_EDGES, np.arange(_LENGTH_BIN_EDGES[-1] + 1), "right"
)


def _byte_classes(byte: int) -> int:
    """Return a character class bitmask. From the lowest bit: lowercase or non-ASCII, uppercase, digit, non-hex, non-ASCII."""
    char = bytes([byte])
    flags = (
        char.islower() or byte > 127,
        char.isupper(),
        char.isdigit(),
        char.lower() > b"f",
        byte > 127,
    )
    return ALPHANUMERIC[byte] * sum(flag << bit for bit, flag in enumerate(flags))


def _hash_last_words(names: Iterable[str]) -> np.ndarray:
    batch = TextBatch(pa.array(names))
    words = batch.words(ALPHANUMERIC)
    return np.unique(batch.hashes(words, fold_case=True)[words.offsets[1:] - 1])


_BYTE_CLASS_TABLE = bytes(map(_byte_classes, range(256)))
# Bitmasks for the lowercase, uppercase and digit flags, and for the letter flags only.
_KINDS, _LETTER_KINDS = 0b111, 0b011
_NAME_SUFFIX_HASHES = _hash_last_words(SECRET_NAMES)


@dataclass(frozen=True)
class SecretTagger:
    chain: ChainModel

    def find(
        self, batch: TextBatch, file_names: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each secret's text index and its start and end code point offsets within that text.

        Ties between tag sequences go to the one with the lower tag at the last token where they differ.
        """
        tokens = batch.words(ALPHANUMERIC)
        line_offsets = _line_offsets(batch, tokens)
        tags = self.chain.decode(
            self.chain.emissions(_extract_features(batch, tokens, file_names)),
            line_offsets,
        )
        secret_indices = np.flatnonzero(tags != OUTSIDE)
        text_indices = np.searchsorted(tokens.offsets, secret_indices, "right") - 1
        is_span_start = (
            (tags[secret_indices] == BEGIN)
            | (np.diff(secret_indices, prepend=-2) > 1)
            | np.isin(secret_indices, line_offsets)
        )
        starts = tokens.starts[secret_indices[is_span_start]]
        ends = tokens.ends[secret_indices[np.roll(is_span_start, -1)]]
        return (
            text_indices[is_span_start],
            batch.characters_before(starts),
            batch.characters_before(ends),
        )


def fit_tagger(examples: Iterable[Example]) -> SecretTagger:
    """Train a tagger on a few thousand short examples, either hand-labeled or synthetic."""
    texts, secrets, file_names = zip(*examples)
    batch = TextBatch(pa.array(texts))
    tokens = batch.words(ALPHANUMERIC)
    starts = batch.characters_before(tokens.starts)
    tags = np.full(len(tokens.starts), OUTSIDE)
    for spans, start_idx, end_idx in zip(secrets, tokens.offsets, tokens.offsets[1:]):
        for span in spans:
            span_tags = tags[
                slice(*(start_idx + np.searchsorted(starts[start_idx:end_idx], span)))
            ]
            span_tags[:1], span_tags[1:] = BEGIN, INSIDE
    features = np.stack(list(_extract_features(batch, tokens, pa.array(file_names))))
    return SecretTagger(
        fit_crf(
            features,
            tags,
            _line_offsets(batch, tokens),
            len(features) << _TEMPLATE_BITS,
            tag_count=3,
        )
    )


def _line_offsets(batch: TextBatch, tokens: ByteSpans) -> np.ndarray:
    """Return the offsets that group tokens by line."""
    return np.union1d(
        tokens.offsets, np.searchsorted(tokens.starts, batch.places(b"\n"))
    )


def _extract_features(
    batch: TextBatch, tokens: ByteSpans, file_names: pa.Array
) -> Iterator[np.ndarray]:
    """Yield one array per feature template with each token's hashed weight index."""
    for template_idx, values in enumerate(
        _evaluate_feature_templates(batch, tokens, file_names)
    ):
        yield hash_to_buckets(values, _TEMPLATE_BITS) + (template_idx << _TEMPLATE_BITS)


def _evaluate_feature_templates(
    batch: TextBatch, tokens: ByteSpans, file_names: pa.Array
) -> Iterator[np.ndarray]:
    has_tokens = tokens.per_text > 0
    first_tokens = tokens.offsets[:-1][has_tokens]
    last_tokens = tokens.offsets[1:][has_tokens] - 1

    def neighbour(values: np.ndarray, offset: int) -> np.ndarray:
        shifted = np.roll(values, -offset)
        shifted[last_tokens if offset > 0 else first_tokens] = 0
        return shifted

    def cross_features(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left * GOLDEN_GAMMA + right

    # Shape components are also separate features, so the model generalizes to shapes not seen in training.
    classes, length_bin, transition_bin = _token_shapes(batch, tokens)
    shape = classes | length_bin << 5 | transition_bin << 9
    yield from (
        shape,
        length_bin,
        transition_bin,
        cross_features(_case_irregularity(batch, tokens), length_bin),
    )
    yield from (neighbour(shape, -1), neighbour(shape, 1))
    yield cross_features(
        _file_kinds(batch, tokens, file_names)[offsets_to_row_ids(tokens.offsets)],
        shape,
    )

    sep_before = _encode_separators(batch, tokens)
    sep_before[first_tokens] = 0
    sep_after = neighbour(sep_before, 1)
    yield from (sep_before, sep_after, cross_features(sep_before, shape))
    yield from (
        cross_features(sep_before, neighbour(shape, -1)),
        cross_features(sep_after, neighbour(shape, 1)),
    )

    word = batch.hashes(tokens, fold_case=True)
    previous_word = neighbour(word, -1)
    yield from (
        word,
        previous_word,
        neighbour(previous_word, -1),
        neighbour(word, 1),
        cross_features(sep_before, previous_word),
    )

    follows_keyword = np.isin(previous_word, _NAME_SUFFIX_HASHES).astype(np.uint64)
    keyword_flags = follows_keyword | neighbour(follows_keyword, -1) << 1
    # Treat the next token as part of the same value if a single symbol joins them, as in a password.
    joined_classes = neighbour(classes & _KINDS, 1) * (
        (sep_after > ord(" ")) & (sep_after < 128)
    )
    yield from (
        cross_features(keyword_flags, sep_before),
        cross_features(np.minimum(keyword_flags, 1), classes & _KINDS | joined_classes),
    )


def _token_shapes(batch: TextBatch, tokens: ByteSpans) -> list[np.ndarray]:
    """Return each token's character class bitmask, binned length and binned count of class transitions."""
    classes = batch.translated(_BYTE_CLASS_TABLE)
    base_classes = classes & _KINDS
    transition_positions = np.flatnonzero(
        (base_classes[1:] != base_classes[:-1])
        & (base_classes[1:] > 0)
        & (base_classes[:-1] > 0)
    )
    transition_counts = np.bincount(
        np.searchsorted(tokens.ends, transition_positions), minlength=len(tokens.ends)
    )
    length_bin, transition_bin = (
        _LENGTH_CLASSES.take(counts, mode="clip")
        for counts in (tokens.lengths, np.minimum(transition_counts, 8))
    )
    return [
        feature.astype(np.uint64)
        for feature in (
            np.bitwise_or.reduceat(classes, tokens.starts),
            length_bin,
            transition_bin,
        )
    ]


def _case_irregularity(batch: TextBatch, tokens: ByteSpans) -> np.ndarray:
    """Return the fraction of each token's bytes, in eighths, that do not end a trigram of same-case letters.

    A camelCase name has as many class transitions as a short key, but its words form longer same-case runs.
    """
    letter_cases = batch.translated(_BYTE_CLASS_TABLE) & _LETTER_KINDS
    same_case_trigrams = np.flatnonzero(
        letter_cases[2:] & letter_cases[1:-1] & letter_cases[:-2]
    )
    counts = np.diff(np.searchsorted(same_case_trigrams, tokens.ends), prepend=0)
    return (8 - 8 * counts // tokens.lengths).astype(np.uint64)


def _encode_separators(batch: TextBatch, tokens: ByteSpans) -> np.ndarray:
    """Encode up to four separator bytes immediately before each token as an integer."""
    preceding_bytes = np.ndarray(
        len(batch.raw), "<u4", bytes(4) + batch.raw, strides=(1,)
    )
    widths = np.minimum(tokens.starts - np.concatenate([[0], tokens.ends])[:-1], 4)
    return (preceding_bytes[tokens.starts] >> 8 * (4 - widths)).view(np.uint64)


def _file_kinds(
    batch: TextBatch, tokens: ByteSpans, file_names: pa.Array
) -> np.ndarray:
    extensions = TextBatch(
        pc.replace_substring_regex(file_names, _EXTENSION, r".\1", max_replacements=1)
    )
    assignment_density_bin = np.searchsorted(
        [0.02, 0.1, 0.3], batch.count(b"=:") / (tokens.per_text + 50)
    )
    return extensions.hashes(
        extensions.lines(), fold_case=True
    ) + assignment_density_bin.astype(np.uint64)

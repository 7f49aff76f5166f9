"""Secret detection and redaction, using regexes for high-confidence formats and a trained tagger for the rest."""

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedbook.llm.frames import Columns, whole_text, with_computed_columns
from deedbook.llm.secret_examples import generate_synthetic_examples
from deedbook.llm.secret_tagger import SecretTagger, fit_tagger
from deedbook.llm.texts import TextBatch
from deedbook.llm.training import SampleLimit, collect_examples

# Maps each kind to (regex, minimum secret length). The regex's only capture group is the secret value.
PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]{14,})", 18),
    "hex": (r"([0-9a-f]{16,})", 16),
}
TAGGED = "tagged"
REDACTED = "[REDACTED]"


class Secret(NamedTuple):
    """A secret's span in code points. An assignment's span starts at its key; the value starts at ``value_start``."""

    kind: str
    start: int
    end: int
    value_start: int


def fit_tagger_to_corpus(
    docs: DataFrame, limit: SampleLimit = SampleLimit()
) -> SecretTagger:
    """Train a tagger on synthetic secrets injected into passages from up to ``limit`` documents with no regex match."""
    texts = collect_examples(
        docs, docs.select("doc_id", F.lit(0).alias("any")), "any", limit
    )["text"]
    matched_indices = {text_idx for text_idx, _ in _find_pattern_matches(texts)}
    return fit_tagger(
        generate_synthetic_examples(
            [
                text
                for i, text in enumerate(texts.to_pylist())
                if i not in matched_indices
            ]
        )
    )


def scan_secrets(
    docs: DataFrame, tagger: SecretTagger, file_name: Column | None = None
) -> DataFrame:
    """Add a ``secrets`` column with the :class:`Secret` spans in each full ``text``, in one pass with no shuffle.

    Each pattern's matches are leftmost and non-overlapping, but matches of different kinds may overlap. The tagger
    adds spans of kind ``tagged``, unless a regex match already contains them. Spans are sorted by start, then by kind
    in ``PATTERNS`` order. Null or empty text has no spans, a null ``file_name`` is treated as empty, and duplicate
    rows get identical results. An existing ``secrets`` column is replaced, and empty input gives empty output. Each
    text is tagged in a single task, which needs about 25 times the text's size in memory.
    """

    def scan_batch(texts: pa.Array, file_names: pa.Array) -> Columns:
        return {"secrets": _find_secrets(texts, file_names, tagger)}

    schema = (
        "secrets array<struct<kind: string, start: long, end: long, value_start: long>>"
    )
    return with_computed_columns(
        docs, schema, scan_batch, whole_text(), _file_name_or_empty(file_name)
    )


def redact_secrets(
    docs: DataFrame, tagger: SecretTagger, file_name: Column | None = None
) -> DataFrame:
    """Replace each secret found by :func:`scan_secrets` with ``REDACTED``, merging overlapping spans.

    Only the value of an assignment is redacted. All rows and other columns are preserved, and text without secrets,
    including null text, is unchanged.
    """

    def redact_batch(texts: pa.Array, file_names: pa.Array) -> Columns:
        secrets_by_text = _find_secrets(texts, file_names, tagger)
        return {
            "redacted": [
                _redact_text(texts[i].as_py(), spans) if spans else None
                for i, spans in enumerate(secrets_by_text)
            ]
        }

    nested_df = docs.select(
        F.struct("*").alias("row"), _file_name_or_empty(file_name).alias("name"), "text"
    )
    redacted_df = with_computed_columns(
        nested_df, "redacted string", redact_batch, whole_text(), F.col("name")
    )
    redacted_row = F.col("row").withField("text", F.coalesce("redacted", "row.text"))
    return redacted_df.select(redacted_row.alias("row")).select("row.*")


def _file_name_or_empty(file_name: Column | None) -> Column:
    return (
        F.lit("")
        if file_name is None
        else F.make_valid_utf8(F.coalesce(file_name.cast("string"), F.lit("")))
    )


def _find_secrets(
    texts: pa.Array, file_names: pa.Array, tagger: SecretTagger
) -> list[list[Secret]]:
    secrets_by_text: list[list[Secret]] = [[] for _ in range(len(texts))]
    for text_idx, secret in _find_pattern_matches(texts):
        secrets_by_text[text_idx].append(secret)
    for text_idx, start, end in np.column_stack(
        tagger.find(TextBatch(texts), file_names)
    ).tolist():
        secrets_by_text[text_idx].append(Secret(TAGGED, start, end, start))
    return [
        list(
            _drop_redundant_tagged_spans(
                sorted(secrets, key=lambda secret: secret.start)
            )
        )
        for secrets in secrets_by_text
    ]


def _find_pattern_matches(texts: pa.Array) -> Iterator[tuple[int, Secret]]:
    """Yield (text index, secret) per match. Arrow's faster regex engine prefilters, so ``re`` scans only a few texts."""
    combined_pattern = "|".join(pattern for pattern, _ in PATTERNS.values())
    for text_idx in pc.indices_nonzero(
        pc.match_substring_regex(texts, combined_pattern)
    ).to_pylist():
        for kind, (pattern, min_length) in PATTERNS.items():
            for match in re.finditer(pattern, texts[text_idx].as_py(), re.ASCII):
                if len(match[1]) >= min_length:
                    yield text_idx, Secret(kind, *match.span(), match.start(1))


def _drop_redundant_tagged_spans(secrets: list[Secret]) -> Iterator[Secret]:
    max_end = 0
    for secret in secrets:
        if secret.kind != TAGGED or secret.end > max_end:
            yield secret
        max_end = max(max_end, secret.end)


def _redact_text(text: str, secrets: list[Secret]) -> str:
    parts, cursor = [], 0
    for start, end in sorted((secret.value_start, secret.end) for secret in secrets):
        if start >= cursor:
            parts += [text[cursor:start], REDACTED]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]

"""Sample labelled documents for model training."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deedbook.llm.frames import prepare_join_side, whole_text


@dataclass(frozen=True)
class SampleLimit:
    """Upper limits on a training sample: the number of whole documents and their total size in bytes."""

    documents: int = 2000
    text_bytes: int = 6 << 20


def held_out() -> Column:
    """Return a predicate for the 20% evaluation holdout: the CRC-32 of ``doc_id`` as a string is divisible by 5.

    The predicate is null for a null id, so such documents are excluded from both training and evaluation.
    """
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def sample_examples(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_documents: int,
    balanced: bool = False,
) -> DataFrame:
    """Return the ``text`` and ``label`` of at most ``max_documents`` labelled documents, sampled by id hash.

    Sampling uses only the ids, so only the sampled texts are shuffled. Null ids, null labels and empty texts are
    dropped, an id with several labels gets the lowest, and examples are deduplicated. A ``balanced`` sample has
    roughly the same number of documents per label, and includes all documents of any label that has fewer.
    """
    valid_labels = labels.select("doc_id", F.col(label_col).alias("label")).dropna()
    deduplicated_labels = valid_labels.groupBy("doc_id").agg(
        F.min("label").alias("label")
    )
    candidates = deduplicated_labels.join(docs.select("doc_id").distinct(), "doc_id")
    rank = F.xxhash64("doc_id")
    if balanced:
        # A uniform value times the label count estimates the document's rank within its label, without a sort.
        candidates = candidates.join(
            prepare_join_side(valid_labels.groupBy("label").count()), "label"
        )
        rank = (rank / 2.0**64 + 0.5) * F.col("count")
    sampled = candidates.orderBy(rank, "doc_id").limit(max_documents)
    examples = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled), "doc_id")
        .where(F.col("text") != "")
    )
    return examples.select(whole_text().alias("text"), "label").distinct()


def collect_examples(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    limit: SampleLimit,
    balanced: bool = False,
) -> pa.RecordBatch:
    """Collect :func:`sample_examples` to the driver in a deterministic pseudo-random order, up to ``limit``.

    Texts larger than a quarter of the byte limit are skipped.
    """
    size = F.octet_length("text")
    examples = sample_examples(
        docs, labels, label_col, limit.documents, balanced
    ).where(size <= limit.text_bytes // 4)
    window = Window.orderBy(F.xxhash64("text"), "label").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    within_limit = examples.withColumn("filled", F.sum(size).over(window)).where(
        F.col("filled") <= limit.text_bytes
    )
    table = within_limit.toArrow().sort_by("filled")
    return pa.record_batch(
        {name: table[name].combine_chunks() for name in ("text", "label")}
    )

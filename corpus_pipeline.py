"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``documents``, ``labels``
and ``benchmark`` tables. Every stage except the last preserves its input columns, regardless of their names. Empty
input produces empty output at every stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedbook.llm.decontamination import drop_contaminated
from deedbook.llm.near_duplicates import drop_near_duplicates
from deedbook.llm.packing import pack_pieces
from deedbook.llm.quality_model import fit_quality_model
from deedbook.llm.queries import SEQUENCE_TOKENS, document_pieces
from deedbook.llm.secret_scan import fit_tagger_to_corpus, redact_secrets
from deedbook.llm.site_quality import drop_low_quality
from deedbook.operators.spread import repartition_if_small
from deedbook.plans.inputs import read_input
from deedbook.sources.scratch import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows the quality classifier rejects, including null and blank texts. Duplicates get the same prediction."""
    model = fit_quality_model(
        read_input(spark, sf_dir, "documents"), read_input(spark, sf_dir, "labels")
    )
    return drop_low_quality(
        repartition_if_small(docs), model, host=F.col("source"), path=F.col("lang")
    )


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest id per group. All null and blank texts are kept."""
    return drop_near_duplicates(repartition_if_small(docs))


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows where at least 5% of the text overlaps the benchmark. Null and empty texts are kept."""
    return drop_contaminated(
        repartition_if_small(docs), read_input(spark, sf_dir, "benchmark")
    )


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars`` if present. No rows are dropped, and null text stays null."""
    redacted_df = redact_secrets(repartition_if_small(docs), fit_tagger_to_corpus(docs))
    return (
        redacted_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else redacted_df
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row's token ids into chunks and pack them into training sequences. Null text is treated as empty."""
    packed_df = pack_pieces(
        document_pieces(repartition_if_small(docs)), SEQUENCE_TOKENS
    )
    return packed_df.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_dedup", keep_one_copy),
    ("decontamination", remove_benchmark_text),
    ("secret_scan", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output in the shared scratch directory."""
    docs = read_input(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs

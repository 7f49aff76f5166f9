"""Corpus queries with production settings, each a function of ``(spark, data_dir)``.

``data_dir`` contains the Parquet tables ``documents``, ``labels``, ``benchmark`` and ``pages``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deedbook.llm.decontamination import find_contamination
from deedbook.llm.html_extraction import extract_main_text
from deedbook.llm.jaccard_join import jaccard_components
from deedbook.llm.language_id import fit_language_model, identify_languages
from deedbook.llm.near_duplicates import cluster_near_duplicates
from deedbook.llm.packing import pack_pieces
from deedbook.llm.quality_model import fit_quality_model
from deedbook.llm.quality_rules import COUNT_COLUMNS, apply_quality_rules
from deedbook.llm.secret_scan import (
    PATTERNS,
    TAGGED,
    fit_tagger_to_corpus,
    scan_secrets,
)
from deedbook.llm.site_quality import classify_with_sites
from deedbook.llm.tokens import tokenize_into_chunks
from deedbook.llm.toxicity import fit_toxicity_model, score_toxicity
from deedbook.llm.training import held_out
from deedbook.llm.url_filter import ALLOW, BLOCK, Rule, filter_urls
from deedbook.operators.spread import repartition_if_small
from deedbook.plans.inputs import read_input, read_repartitioned

URL_RULES = (
    Rule(BLOCK, "net"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)
TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_ID = 1


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, and whether it passes the rules and classifier."""
    docs = read_input(spark, data_dir, "documents")
    model = fit_quality_model(docs, read_input(spark, data_dir, "labels"))
    return apply_quality_rules(repartition_if_small(docs), model).select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept", "probability"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's benchmark overlap: its extent, the matching items and the matching spans."""
    contamination_df = find_contamination(
        read_repartitioned(spark, data_dir, "documents"),
        read_input(spark, data_dir, "benchmark"),
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        _format_spans(F.col("passages"), "start", "end").alias("spans"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents, and flag the one to keep in each cluster."""
    return cluster_near_duplicates(
        read_repartitioned(spark, data_dir, "documents")
    ).select("doc_id", "class_id", "kept")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets: match counts per regex, a digest of the regex matches, and all spans."""
    docs = read_input(spark, data_dir, "documents")
    pattern_matches = F.filter("secrets", lambda secret: secret.kind != TAGGED)

    def count_matches(kind: str) -> Column:
        return (
            F.size(F.filter("secrets", lambda secret: secret.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return scan_secrets(repartition_if_small(docs), fit_tagger_to_corpus(docs)).select(
        "doc_id",
        *map(count_matches, PATTERNS),
        F.sha2(_format_spans(pattern_matches, "kind", "start", "end"), 256).alias(
            "base_sha256"
        ),
        _format_spans(F.col("secrets"), "kind", "start", "end").alias("spans"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL based on a matching rule or its host's reputation in the link graph."""
    verdicts_df = filter_urls(read_input(spark, data_dir, "pages"), URL_RULES)
    return verdicts_df.select(
        "page_id", "host", "path", "rule", "verdict", "trust", "distrust"
    )


def site_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with site priors. Documents have no URL, so source is the host and language the path."""
    docs = read_input(spark, data_dir, "documents")
    model = fit_quality_model(docs, read_input(spark, data_dir, "labels"))
    classified_df = classify_with_sites(
        repartition_if_small(docs), model, F.col("source"), F.col("lang")
    )
    return classified_df.select(
        "doc_id", "kept", "quality", "probability", "host_quality", "path_quality"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability. Labels in the 20% holdout set are excluded from training."""
    docs = read_repartitioned(spark, data_dir, "documents")
    model = fit_toxicity_model(
        docs, read_input(spark, data_dir, "labels").where(~held_out())
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", predicted
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each page as plain text."""
    extracted_df = extract_main_text(read_repartitioned(spark, data_dir, "pages"))
    return extracted_df.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed training sequences, with a checksum instead of token ids."""
    chunks_df = document_pieces(read_repartitioned(spark, data_dir, "documents"))
    return pack_pieces(chunks_df.drop("ids"), SEQUENCE_TOKENS)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The 20% holdout set is excluded from training."""
    docs = read_input(spark, data_dir, "documents")
    predictions_df = identify_languages(
        repartition_if_small(docs), fit_language_model(docs.where(~held_out()))
    )
    return predictions_df.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's five-word shingle count and connected component in an exact Jaccard join at 0.8."""
    return jaccard_components(read_repartitioned(spark, data_dir, "documents"))


def document_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize ``docs`` into chunks and add ``ids_crc32``. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER
    )
    return tokenize_into_chunks(
        docs, tokenizer_file, SEQUENCE_TOKENS, END_ID
    ).withColumn("ids_crc32", F.crc32("ids"))


def _format_spans(spans: Column, *fields: str) -> Column:
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", *(span[name] for name in fields))
        ),
        ",",
    )

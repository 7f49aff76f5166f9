"""End-to-end tests of each corpus query and the pipeline against reference implementations or thresholds."""

import math
import re
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from itertools import accumulate
from statistics import fmean

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from deedbook.llm import queries
from deedbook.llm.secret_scan import REDACTED
from deedbook.sources.scratch import materialize
from tests.by_hand.warehouse import group_by
from tests.llm import by_hand
from tests.support import assert_same_rows, records, table


def collect_stage_outputs(spark, data_dir):
    stage_dfs = [spark.read.parquet(f"{data_dir}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], data_dir)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[1:-1])
    return list(map(records, stage_dfs))


@pytest.fixture(scope="module")
def result_of(request, spark, corpus_dir):
    """Run the queries for the selected tests and return a function that looks up a result by query name.

    Each test must be named after its query. Queries run concurrently because planning dominates on small tables.
    """

    def run_query(name):
        if name == "pipeline":
            return collect_stage_outputs(spark, corpus_dir)
        return records(getattr(queries, name)(spark, corpus_dir))

    names = {
        test.originalname.removeprefix("test_")
        for test in request.session.items
        if test.module is request.module
    }
    with ThreadPoolExecutor(4) as pool:
        futures = {
            name: pool.submit(run_query, name)
            for name in sorted(names, key=lambda name: name != "pipeline")
        }
    return lambda name: futures[name].result()


@pytest.fixture
def rows(request, result_of):
    return result_of(request.node.originalname.removeprefix("test_"))


@pytest.fixture
def docs(corpus_dir):
    return table(corpus_dir, "documents")


def assert_leading_columns(rows, expected):
    num_columns = len(expected[0]) if expected else 0
    assert_same_rows([dict(list(row.items())[:num_columns]) for row in rows], expected)


def pair_with_docs(rows, docs):
    assert Counter(row["doc_id"] for row in rows) == Counter(
        doc["doc_id"] for doc in docs
    )
    docs_by_id = {doc["doc_id"]: doc for doc in docs}
    return [(row, docs_by_id[row["doc_id"]]) for row in rows]


def agreement(rows, column, corpus_dir, label_col):
    labels = {
        row["doc_id"]: row[label_col]
        for row in table(corpus_dir, "labels")
        if row[label_col] is not None
    }
    return fmean(
        [
            row[column] == labels[row["doc_id"]]
            for row in rows
            if row["doc_id"] in labels
        ]
        or [1]
    )


def is_held_out(doc):
    return zlib.crc32(str(doc["doc_id"]).encode()) % 5 == 0


def assert_packed(rows, docs, tokenizer_dir):
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/{queries.TOKENIZER}")
    expected = [
        (doc["doc_id"], *chunk)
        for doc in docs
        for chunk in by_hand.pieces(doc["text"], tokenizer)
    ]
    assert sorted(tuple(row.values())[:5] for row in rows) == sorted(expected)
    sequences = group_by(
        sorted(rows, key=lambda row: row["offset"]), "sequence_id"
    ).values()
    for chunks in sequences:
        *offsets, total = accumulate((chunk["length"] for chunk in chunks), initial=0)
        assert [chunk["offset"] for chunk in chunks] == offsets and total <= 4096
    assert len(sequences) <= math.ceil(sum(row["length"] for row in rows) / 4096) + 1


def test_quality_rules(rows, docs, corpus_dir):
    assert_leading_columns(
        rows,
        [
            {"doc_id": doc["doc_id"]} | by_hand.compute_quality_counts(doc["text"])
            for doc in docs
        ],
    )
    assert not any(row["kept"] for row in rows if row["base_failed"])
    assert (
        agreement(
            [row for row in rows if not row["base_failed"]],
            "kept",
            corpus_dir,
            "quality",
        )
        >= 0.98
    )


def test_benchmark_contamination(rows, docs, corpus_dir):
    ngram_index = by_hand.index_benchmark_ngrams(table(corpus_dir, "benchmark"))
    assert_leading_columns(
        rows,
        [
            {"doc_id": d["doc_id"]}
            | by_hand.compute_contamination(d["text"], ngram_index)
            for d in docs
        ],
    )


def test_near_duplicates(rows, docs):
    clusters = by_hand.find_duplicate_clusters(
        {doc["doc_id"]: doc["text"] for doc in docs}
    )
    assert_same_rows(
        rows,
        [
            {"doc_id": doc_id, "class_id": cluster_id, "kept": doc_id == cluster_id}
            for doc_id, cluster_id in clusters.items()
        ],
    )


def test_secret_spans(rows, docs):
    assert_leading_columns(
        rows,
        [
            {"doc_id": doc["doc_id"]} | by_hand.detect_secrets_by_pattern(doc["text"])
            for doc in docs
        ],
    )
    for row, doc in pair_with_docs(rows, docs):
        span_counts = Counter(
            span.partition(":")[0] for span in row["spans"].split(",")
        )
        assert all(
            span_counts[kind] == row[f"n_{kind}"]
            for kind in ("assign", "access", "hex")
        )
        assert not span_counts["tagged"] or re.search("[0-9=:]", doc["text"])


def test_url_verdicts(rows, corpus_dir):
    def build_expected_row(page):
        host, path, rule = by_hand.match_url_rule(page["url"], queries.URL_RULES)
        return {
            "page_id": page["page_id"],
            "host": host,
            "path": path,
            "rule": rule and rule.host + rule.path,
        }

    assert_leading_columns(
        rows, list(map(build_expected_row, table(corpus_dir, "pages")))
    )
    verdicts = {rule.host + rule.path: [rule.verdict] for rule in queries.URL_RULES} | {
        None: ["allow", "block"]
    }
    assert all(row["verdict"] in verdicts[row["rule"]] for row in rows)


def test_site_quality(rows, docs, corpus_dir):
    for row, doc in pair_with_docs(rows, docs):
        assert 0 <= row["quality"] <= bool(by_hand.split_words(doc["text"]))
    assert agreement(rows, "kept", corpus_dir, "quality") >= 0.98


def test_toxicity_scores(rows, docs, corpus_dir):
    for row, doc in pair_with_docs(rows, docs):
        assert (row["held_out"], row["predicted"]) == (
            is_held_out(doc),
            row["score"] >= 0.5,
        )
        assert 0 <= row["score"] <= bool(doc["text"])
    if len(docs) >= 1000:
        assert (
            agreement(
                [row for row in rows if row["held_out"]],
                "predicted",
                corpus_dir,
                "toxic",
            )
            >= 0.93
        )


def test_page_texts(rows, corpus_dir):
    texts = [
        (page, by_hand.extract_article_text(page["html"]))
        for page in table(corpus_dir, "pages")
    ]
    assert_same_rows(
        rows,
        [
            {"page_id": p["page_id"], "url": p["url"], "text": t, "n_chars": len(t)}
            for p, t in texts
        ],
    )


def test_packed_sequences(tokenizer_dir, rows, docs):
    assert_packed(rows, docs, tokenizer_dir)


def test_document_languages(rows, docs):
    for row, doc in pair_with_docs(rows, docs):
        assert row["held_out"] == is_held_out(doc)
        assert (row["lang_pred"] != "und") == any(map(str.isalpha, doc["text"] or ""))
        assert 0 <= row["score"] <= 1
    held_out_matches = [
        row["lang_pred"] == doc["lang"]
        for row, doc in pair_with_docs(rows, docs)
        if row["held_out"] and doc["lang"]
    ]
    assert fmean(held_out_matches or [1]) >= 0.97


def test_similar_documents(rows, docs):
    assert_same_rows(rows, by_hand.find_jaccard_components(docs))


def test_pipeline(tokenizer_dir, rows, corpus_dir):
    raw, filtered, deduplicated, decontaminated, redacted, packed = rows
    filtered_ids = {doc["doc_id"] for doc in filtered}
    assert_same_rows(filtered, [doc for doc in raw if doc["doc_id"] in filtered_ids])
    assert (
        agreement(
            [doc | {"kept": doc["doc_id"] in filtered_ids} for doc in raw],
            "kept",
            corpus_dir,
            "quality",
        )
        >= 0.98
    )

    clusters = by_hand.find_duplicate_clusters(
        {doc["doc_id"]: doc["text"] for doc in filtered}
    )
    assert_same_rows(
        deduplicated,
        [
            group[0]
            for doc_id, group in group_by(filtered, "doc_id").items()
            if clusters[doc_id] == doc_id
        ],
    )

    ngram_index = by_hand.index_benchmark_ngrams(table(corpus_dir, "benchmark"))
    assert_same_rows(
        decontaminated,
        [
            d
            for d in deduplicated
            if not by_hand.compute_contamination(d["text"], ngram_index)["contaminated"]
        ],
    )

    no_secrets = by_hand.detect_secrets_by_pattern("")
    for after, before in pair_with_docs(redacted, decontaminated):
        assert by_hand.detect_secrets_by_pattern(after["text"]) == no_secrets and after[
            "n_chars"
        ] == len(after["text"])
        assert after["text"] == before["text"] or REDACTED in after["text"]
        assert (
            after["text"] == before["text"]
            or by_hand.detect_secrets_by_pattern(before["text"]) != no_secrets
        )
    assert_packed(packed, redacted, tokenizer_dir)

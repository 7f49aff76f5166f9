"""Tests for per-word versus full-text tokenization, and for sequence packing via brute force and a round trip."""

from itertools import combinations
from pathlib import Path
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

from deedbook.llm.packing import assemble_sequences, best_two_fit, pack_pieces
from deedbook.llm.tokens import supports_per_word_encoding, tokenize_into_chunks
from tests.llm.corpus import documents, generate_text
from tests.support import get_executed_plan, create_df, records, collect_sorted_tuples


def test_swapping_shortest_chunk_for_a_pair_uses_fewer_bins_than_greedy():
    assert list(best_two_fit(np.array([5, 4, 4, 3, 2, 2]), 10)) == [
        [5, 3, 2],
        [4, 4, 2],
    ]


@pytest.mark.parametrize("seed", range(20))
def test_bin_utilization_matches_brute_force_pair_search(seed):
    remaining = sorted(Random(seed).choices(range(5, 61), k=30), reverse=True)
    for packed_bin in list(best_two_fit(np.array(remaining), 100)):
        greedy_bin, skipped = [], []
        for length in remaining:
            (greedy_bin if sum(greedy_bin) + length <= 100 else skipped).append(length)
        swap_totals = (
            [sum(greedy_bin[:-1]) + a + b for a, b in combinations(skipped, 2)]
            if len(greedy_bin) > 1
            else []
        )
        assert sum(packed_bin) == max(
            total for total in [sum(greedy_bin), *swap_totals] if total <= 100
        )
        for length in packed_bin:
            remaining.remove(length)
    assert not remaining


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_documents_round_trip_through_packed_sequences(
    spark, tokenizer_dir, monkeypatch, name, by_word
):
    for setting, value in {
        "tokens.MEMORY_BITS": 3,
        "tokens.MEMORY_IDS": 50,
        "packing.SHARD_TOKENS": 2000,
    }.items():
        monkeypatch.setattr(f"deedbook.llm.{setting}", value)
    rng = Random(0)
    tokenizer_path = Path(tokenizer_dir, name)
    symbols = [*" \t\n\v\f\r\x1c\x85\xa0'sΣİe\u0301!1😀", "<|endoftext|>"]
    texts = [generate_text(rng, n) for n in range(60)] + [
        "".join(rng.choices(symbols, k=20)) for _ in range(100)
    ]
    assert supports_per_word_encoding(tokenizer_path.read_text()) == by_word

    packed_df = pack_pieces(
        tokenize_into_chunks(
            documents(spark, texts), str(tokenizer_path), capacity=64, end_id=1
        ),
        64,
    )
    sequences = {
        row["sequence_id"]: np.frombuffer(row["ids"], "<u4")
        for row in records(assemble_sequences(packed_df))
    }
    unpacked_ids = [[] for _ in texts]
    for doc_id, _, sequence_id, offset, length in collect_sorted_tuples(
        packed_df, "doc_id", "piece", "sequence_id", "offset", "length"
    ):
        unpacked_ids[doc_id] += sequences[sequence_id][
            offset : offset + length
        ].tolist()
    encodings = Tokenizer.from_file(str(tokenizer_path)).encode_batch(
        texts, add_special_tokens=False
    )
    assert unpacked_ids == [[*encoding.ids, 1] for encoding in encodings]
    assert max(map(len, sequences.values())) == 64


def test_packing_is_independent_of_partitioning_and_rejects_oversized_chunks(
    spark, monkeypatch
):
    monkeypatch.setattr("deedbook.llm.packing.SHARD_PIECES", 100)
    chunks_df = create_df(
        spark,
        [(i, 0, i % 9 + 1) for i in range(300)],
        "doc_id long, piece int, length long",
    )
    assert collect_sorted_tuples(
        pack_pieces(chunks_df.repartition(7), 10)
    ) == collect_sorted_tuples(pack_pieces(chunks_df.coalesce(1), 10))
    assert get_executed_plan(pack_pieces(chunks_df, 10)).count("Exchange") == 1
    with pytest.raises(ValueError, match="between 1 and 8"):
        pack_pieces(chunks_df, 8)

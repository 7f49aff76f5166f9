"""Tests for text deobfuscation and toxicity scoring. The insults and their obfuscations are synthetic test data."""

import math
import re
from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from deedbook.llm import deobfuscation as channel
from deedbook.llm.character_model import NUM_CONTEXTS, SYMBOL_BITS, encode_symbols
from deedbook.llm.deobfuscation import deobfuscate, restore_texts, viterbi
from deedbook.llm.fitting import apply_calibration
from deedbook.llm.toxicity import (
    MARKER_LOG_ODDS,
    MARKER_PRECISION,
    STEM_BYTES,
    fit_toxicity_model,
    score_toxicity,
)
from tests.llm.corpus import documents
from tests.support import collect_sorted_tuples

WORDS = "you are a good person and I will see all the people at school in 2024, so tell me what is wrong here!".split()
INSULTS = ("idiot", "stupid", "loser", "moron")
OBFUSCATED_INSULTS = {
    "1d10t": "idiot",
    "s t u p i d": "stupid",
    "LOOOOSER": "loser",
    "m.0.r.0.n": "moron",
    "$tuuup!d": "stupid",
}


def generate_sentence(rng, *extra_words):
    return " ".join(
        rng.sample([*rng.choices(WORDS, k=25), *extra_words], 25 + len(extra_words))
    )


def examples():
    """Generate training sentences, of which every fourth is toxic."""
    rng = Random(0)
    return [
        generate_sentence(rng, *rng.sample(INSULTS, n))
        for n in [2, 0, 0, 0, 1, 0, 0, 0] * 50
    ]


@pytest.fixture(scope="module")
def model(spark):
    docs = documents(spark, examples())
    return fit_toxicity_model(
        docs, docs.selectExpr("doc_id", "int(doc_id % 4 = 0) AS toxic")
    )


def test_viterbi_finds_minimum_cost_path():
    rng = np.random.default_rng(0)
    character_costs = rng.random(NUM_CONTEXTS << SYMBOL_BITS) * 5
    candidates = np.tile([*b"1il", -1], (15, 1))
    costs = np.where(
        rng.random((15, 4)) < [1, 0.6, 0.6, 0.6],
        rng.random((15, 4)) * [1, 1, 1, 6],
        np.inf,
    )
    bounds = np.array([0, 1, 7, 10, 15])
    contexts = rng.integers(0, NUM_CONTEXTS, 4)

    def compute_path_cost(path, start, context):
        cost = 0
        for pos, code_point in enumerate(path, start):
            cost += costs[pos, list(candidates[pos]).index(code_point)]
            if code_point >= 0:
                ngram = (
                    context << SYMBOL_BITS | encode_symbols(np.array([code_point]))[0]
                )
                cost = cost + character_costs[ngram]
                context = ngram % NUM_CONTEXTS
        return cost

    decoded = viterbi(candidates, costs, bounds, contexts, character_costs)
    for start, end, context in zip(bounds, bounds[1:], contexts):
        min_cost = min(
            compute_path_cost(path, start, context)
            for path in product(*candidates[start:end])
        )
        assert compute_path_cost(decoded[start:end], start, context) == pytest.approx(
            min_cost
        )


def test_deobfuscate_restores_words_and_preserves_plain_text(spark, model):
    cases = {
        f"see the {text} here!": f"see the {word} here!"
        for text, word in OBFUSCATED_INSULTS.items()
    }
    cases |= {
        "All good at school in 2024, é 😀\n": "all good at school in 2024, é 😀\n",
        None: "",
    }
    assert (
        dict(
            collect_sorted_tuples(
                deobfuscate(documents(spark, cases), model.character_costs),
                "text",
                "restored",
            )
        )
        == cases
    )


def test_restores_words_at_any_offset_in_long_obfuscated_text(model):
    # The synthetic leetspeak is dense enough to form a single ambiguous span.
    lengths = range(1, 150)
    texts = pa.array(["y0u " * n + "1d10t 10s3r m0r0n " for n in lengths])
    assert restore_texts(texts, model.character_costs).to_pylist() == [
        "you " * n + "idiot loser moron " for n in lengths
    ]


def test_collapses_repeated_letters_of_any_run_length(model):
    # The elongated insults are synthetic test data.
    texts = pa.array([f"the l{'o' * n}ser here" for n in (5, 127, 128, 129, 130, 1000)])
    assert set(restore_texts(texts, model.character_costs).to_pylist()) == {
        "the loser here"
    }


def test_restore_texts_is_independent_of_batching(model):
    rng = Random(2)
    texts = [
        "".join(rng.choices("aao1!$ . \né", k=rng.randrange(12))) for _ in range(400)
    ]
    unbatched = [
        restore_texts(pa.array([text]), model.character_costs)[0].as_py()
        for text in texts
    ]
    assert (
        restore_texts(pa.array(texts), model.character_costs).to_pylist() == unbatched
    )


def test_obfuscated_insults_score_as_toxic(spark, model):
    rng = Random(1)
    texts = [
        f"{generate_sentence(rng)} the {text} here" for text in OBFUSCATED_INSULTS
    ] + [generate_sentence(rng) for _ in range(5)]
    scores = collect_sorted_tuples(
        score_toxicity(documents(spark, texts), model), "doc_id", "score"
    )
    assert [score >= 0.5 for _, score in scores] == [True] * 5 + [False] * 5


def test_restore_texts_matches_brute_force_search(model):
    def generate_candidates(word, pos):
        char = word[pos]
        yield char, 0
        yield from (
            (letter, channel.LEET_COST) for letter in channel.LEET.get(char, "")
        )
        if char in channel.SEPARATORS + " ":
            yield "", (
                channel.SPACING_COST
                if re.fullmatch(r"(\w\W){2,}\w", word)
                else channel.SEPARATOR_COST
            )
        elif pos and char == word[pos - 1]:
            yield "", channel.RUN_COST if char * 3 in word else channel.DOUBLE_COST

    def compute_path_cost(path):
        cost, context = sum(cost for _, cost in path), 0
        for symbol in encode_symbols(
            np.array([*f"the {''.join(char for char, _ in path)} here".encode()])
        ):
            ngram = context << SYMBOL_BITS | symbol
            cost, context = cost + model.character_costs[ngram], ngram % NUM_CONTEXTS
        return cost

    for word in [
        "1d10t",
        "p30p13",
        "w r 0 n g",
        "m.0.r.0.n",
        "$tuuup!d",
        "pe-rs0n",
        "sch0001",
        "te11",
        "wh@t",
        "x9z7q",
    ]:
        best_path = min(
            product(*(generate_candidates(word, pos) for pos in range(len(word)))),
            key=compute_path_cost,
        )
        expected = f"the {''.join(char for char, _ in best_path)} here"
        assert restore_texts(
            pa.array([f"the {word} here"]), model.character_costs
        ).to_pylist() == [expected]


def test_scores_match_reference_implementation(spark, model):
    def restore_and_tokenize(texts):
        return [
            re.findall("[a-z0-9]+", text)
            for text in restore_texts(
                pa.array(texts), model.character_costs
            ).to_pylist()
        ]

    def extract_word_features(word):
        return {word, *(f"{word[:size]}-" for size in STEM_BYTES if size < len(word))}

    log_odds, toxic_prior = {}, (100 + 1) / (400 + 2)
    for doc_id, words in enumerate(restore_and_tokenize(examples())):
        likelihood_ratio = (
            (1 - MARKER_PRECISION) / (1 - toxic_prior)
            if doc_id % 4
            else MARKER_PRECISION / toxic_prior
        )
        for feature in set().union(*map(extract_word_features, words)):
            log_odds[feature] = log_odds.get(feature, MARKER_LOG_ODDS) + math.log(
                likelihood_ratio
            )

    def score_word(word):
        max_log_odds = max(
            log_odds.get(feature, MARKER_LOG_ODDS)
            for feature in extract_word_features(word)
        )
        return 1 / (1 + math.exp(-max_log_odds)) if max_log_odds >= -4 else 0

    def compute_doc_features(words):
        log_sums = (
            math.log1p(sum(map(score_word, tokens))) for tokens in (words, set(words))
        )
        return [*log_sums, max(map(score_word, words)), math.log1p(len(words) / 100)]

    rng = Random(3)
    texts = [
        generate_sentence(
            rng, *rng.choices([*OBFUSCATED_INSULTS, "idiotic", "unheard"], k=n % 4)
        )
        for n in range(40)
    ]
    expected = apply_calibration(
        np.array([*map(compute_doc_features, restore_and_tokenize(texts))]),
        model.calibration,
    )
    scores = [
        score
        for _, score in collect_sorted_tuples(
            score_toxicity(documents(spark, texts), model), "doc_id", "score"
        )
    ]
    assert scores == pytest.approx(expected.tolist())

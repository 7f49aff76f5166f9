"""Tests for model requests and the correction cache. All notes and chat responses are synthetic test data."""

import io
import json
import threading
import time
from itertools import accumulate
from unittest import mock

import pytest
from pyspark import SparkContext, TaskContext
from pyspark.errors import PythonException

from deedbook.entities import CACHE_SCHEMA, CORRECTION, NOTE
from deedbook.jobs.corrections import compact_cache, apply_corrections, rebuild_cache
from deedbook.models import ChatModel, TimeoutModel
from deedbook.operators.correction import answers
from deedbook.operators.model_calls import (
    LEAST_ATTEMPTS,
    ModelError,
    call_model,
    compare_models,
    split_into_checkpoint_batches,
    map_distinct,
)
from tests.samples import RecordingModel, SimulatedCrash, stopped_before_publishing
from tests.support import create_df, collect_sorted_tuples

CACHE_ENTRIES = [
    (1, "a", "old"),
    (2, "a", "None"),
    (3, "b", "forgotten"),
    (4, "b", None),
    (5, "", "x"),
    (6, "e", ""),
]


@pytest.fixture
def cache(spark, warehouse):
    warehouse.cache.replace(create_df(spark, CACHE_ENTRIES, CACHE_SCHEMA))
    return warehouse.cache


def notes(spark, *values):
    return create_df(spark, [(value,) for value in values], "note string")


def test_calls_model_once_per_distinct_cache_miss(spark, cache, tmp_path):
    model = RecordingModel(tmp_path / "requests")
    notes_df = notes(spark, "a", "b", "b", "A", "e", "", None)
    assert collect_sorted_tuples(
        apply_corrections(cache, notes_df, "note", model), "note", "corrected", "origin"
    ) == [
        (None, None, "blank"),
        ("", "", "blank"),
        ("A", "A", "model"),
        ("a", "None", "cache"),
        ("b", "B", "model"),
        ("b", "B", "model"),
        ("e", "", "cache"),
    ]
    assert ("b", "B", "cache") in collect_sorted_tuples(
        apply_corrections(cache, notes_df, "note", model), "note", "corrected", "origin"
    )
    assert model.requests() == ["A", "b"]
    assert cache.read().schema == CACHE_SCHEMA
    assert cache.read().select("seq").distinct().count() == len(CACHE_ENTRIES) + 2


def test_caches_successful_responses_when_one_request_fails(spark, warehouse, tmp_path):
    notes_df = notes(spark, "a", "b", "c")
    with pytest.raises(ModelError, match="1 of 3.*no reply"):
        apply_corrections(
            warehouse.cache,
            notes_df,
            "note",
            RecordingModel(tmp_path / "first", refuses="b", concurrency=1),
        )
    model = RecordingModel(tmp_path / "second")
    assert collect_sorted_tuples(
        apply_corrections(warehouse.cache, notes_df, "note", model), "corrected"
    ) == [("A",), ("B",), ("C",)]
    assert model.requests() == ["b"]


def test_crash_loses_only_last_checkpoint_batch(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr("deedbook.operators.model_calls.WAVE_DEPTH", 10)
    notes_df = notes(spark, *(f"note {n}" for n in range(60)))
    with stopped_before_publishing("correction_cache", after=2), pytest.raises(
        SimulatedCrash
    ):
        apply_corrections(
            warehouse.cache,
            notes_df,
            "note",
            RecordingModel(tmp_path / "first", concurrency=2),
        )
    model = RecordingModel(tmp_path / "second", concurrency=1)
    assert (
        apply_corrections(warehouse.cache, notes_df, "note", model)
        .where("corrected = upper(note)")
        .count()
        == 60
    )
    assert 0 < len(model.requests()) < 30
    assert warehouse.cache.read().select("seq").distinct().count() == 60


@pytest.mark.parametrize("count", [1, 200])
def test_retries_recover_from_twenty_initial_failures_per_task(spark, warehouse, count):
    calls = []

    def cold_start_model(note):
        calls.append(note)
        if len(calls) <= 20:
            raise ConnectionError("starting up")
        return note.upper()

    corrected_df = apply_corrections(
        warehouse.cache,
        notes(spark, *(f"note {n}" for n in range(count))),
        "note",
        cold_start_model,
    )
    assert corrected_df.where("corrected = upper(note)").count() == count


def test_model_outage_attempts_all_notes_and_caches_responses_before_failing(
    spark, warehouse, tmp_path
):
    recorder = RecordingModel(tmp_path / "requests")

    def failing_model(note):
        response = recorder(note)
        if len(list(recorder.folder.iterdir())) > 10:
            raise ConnectionError("gone")
        return response

    failing_model.concurrency = 1
    with pytest.raises(ModelError, match="50 of 60.*gone"):
        apply_corrections(
            warehouse.cache, notes(spark, *map(str, range(60))), "note", failing_model
        )
    assert len(recorder.requests()) == 10 + 50 * LEAST_ATTEMPTS
    assert answers(warehouse.cache.read()).count() == 10


def test_each_checkpoint_batch_reads_only_its_own_notes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("deedbook.operators.model_calls.WAVE_DEPTH", 10)
    batches = split_into_checkpoint_batches(
        notes(spark, *map(str, range(60))), RecordingModel(tmp_path, concurrency=2)
    )
    assert len(batches) == 3
    assert (
        sum(spark.read.parquet(*batch.inputFiles()).count() for batch in batches) == 60
    )


@pytest.mark.parametrize("concurrency", [3, 8])
def test_task_count_matches_concurrency_up_to_default_parallelism(spark, concurrency):
    def get_partition_id(_):
        return str(TaskContext.get().partitionId())

    get_partition_id.concurrency = concurrency
    notes_df = spark.range(200).selectExpr("string(id) AS note").distinct()
    num_tasks = (
        call_model(notes_df, get_partition_id)
        .read()
        .select("answer")
        .distinct()
        .count()
    )
    assert num_tasks == min(concurrency, spark.sparkContext.defaultParallelism)


@pytest.mark.parametrize("concurrency", [16, 7])
def test_peak_in_flight_requests_match_concurrency_limit_on_four_cores(
    spark, tmp_path, concurrency
):
    def barrier_model(note):
        """Wait up to 30 s for ``concurrency`` requests to start, then return this request's start and end times."""
        start_time = time.time()
        (tmp_path / note).touch()
        while (
            len(list(tmp_path.iterdir())) < concurrency
            and time.time() < start_time + 30
        ):
            time.sleep(0.01)
        time.sleep(0.02)
        return f"{start_time} {time.time()}"

    barrier_model.concurrency = concurrency
    with mock.patch.object(
        SparkContext,
        "defaultParallelism",
        min(4, spark.sparkContext.defaultParallelism),
    ):
        responses_df = call_model(
            notes(spark, *map(str, range(100))), barrier_model
        ).read()
    intervals = [
        map(float, response.split())
        for (response,) in collect_sorted_tuples(responses_df, "answer")
    ]
    events = sorted(event for interval in intervals for event in zip(interval, (1, -1)))
    assert (len(events), max(accumulate(delta for _, delta in events))) == (
        200,
        concurrency,
    )


def test_hanging_model_fails_fast_and_caches_successful_responses(
    spark, warehouse, tmp_path
):
    recorder = RecordingModel(tmp_path / "requests")

    def hanging_model(note):
        response = recorder(note)
        if len(list(recorder.folder.iterdir())) > 10:
            time.sleep(0.3)
            raise TimeoutError("no reply in time")
        return response

    hanging_model.concurrency, hanging_model.longest_outage = 1, 1
    notes_df = notes(spark, *map(str, range(900)))
    with pytest.raises(
        ModelError, match="890 of 900.*not sent after 1 s.*no reply in time"
    ):
        apply_corrections(warehouse.cache, notes_df, "note", hanging_model)
    assert len(recorder.requests()) <= 15
    apply_corrections(
        warehouse.cache, notes_df, "note", model := RecordingModel(tmp_path / "second")
    )
    assert len(model.requests()) == 890


def test_rebuild_does_not_modify_source_cache(warehouse, cache, tmp_path):
    model = RecordingModel(tmp_path / "requests")
    target = warehouse.table("new_cache")
    rebuild_cache(cache.read(), target, model)
    assert model.requests() == ["", "a", "b", "e"]
    assert collect_sorted_tuples(target.read()) == [
        (seq, note, note.upper()) for seq, note, _ in CACHE_ENTRIES
    ]
    assert collect_sorted_tuples(cache.read()) == CACHE_ENTRIES


def test_rebuild_resumes_after_failure_and_restarts_after_success(
    warehouse, cache, tmp_path
):
    target = warehouse.table("new_cache")
    with pytest.raises(ModelError):
        rebuild_cache(
            cache.read(), target, RecordingModel(tmp_path / "first", refuses="b")
        )
    assert not target.exists()
    for run, expected in {"second": ["b"], "third": ["", "a", "b", "e"]}.items():
        rebuild_cache(cache.read(), target, model := RecordingModel(tmp_path / run))
        assert model.requests() == expected
        assert collect_sorted_tuples(target.read()) == [
            (seq, note, note.upper()) for seq, note, _ in CACHE_ENTRIES
        ]


def test_compaction_preserves_cache_lookup_results(cache):
    before = collect_sorted_tuples(answers(cache.read()))
    compact_cache(cache)
    assert collect_sorted_tuples(cache.read(), NOTE, CORRECTION) == [
        ("a", "None"),
        ("b", None),
        ("e", ""),
    ]
    assert collect_sorted_tuples(answers(cache.read())) == before


def test_map_distinct_limits_batch_size_and_sends_each_value_once(spark, tmp_path):
    model = RecordingModel(tmp_path / "requests")
    values = [str(n) for n in range(100)]

    def report_batch_size(batch):
        return [str(len(batch)) for _ in map(model, batch)]

    result = map_distinct(
        notes(spark, *values, *values, None), "note", report_batch_size, batch_size=3
    )
    assert result.count() == 201
    assert (
        {"3", None}
        <= {size for (size,) in collect_sorted_tuples(result, "note_normalized")}
        <= {"1", "2", "3", None}
    )
    assert model.requests() == sorted(values)


def test_map_distinct_raises_on_batch_length_mismatch(spark):
    with pytest.raises(PythonException, match="came back with 0"):
        map_distinct(notes(spark, "a"), "note", lambda batch: [])


def test_compare_models_scores_against_accepted_answers(spark):
    cases = create_df(
        spark, [("ab", "AB"), ("cd", "Cd")], "note string, accepted string"
    )
    scores = compare_models(cases, {"upper": str.upper, "mute": lambda note: None})
    expected = [("mute", 2, 0, 0), ("upper", 0, 0.5, 0.75)]
    assert (
        collect_sorted_tuples(scores, "model", "failures", "agreement", "similarity")
        == expected
    )


def test_chat_request_contains_only_instructions_and_current_note():
    model = ChatModel("http://models.invalid/v1/chat/completions", "small")
    response_body = json.dumps(
        {"choices": [{"message": {"content": "After 5:00 PM"}}]}
    ).encode()
    with mock.patch(
        "urllib.request.urlopen",
        side_effect=lambda *args, **kwargs: io.BytesIO(response_body),
    ) as mock_urlopen:
        assert [model("noon"), model("aftr 5")] == ["After 5:00 PM"] * 2
    assert mock_urlopen.call_args.kwargs == {"timeout": 120}
    messages = json.loads(mock_urlopen.call_args.args[0].data)["messages"]
    assert [message["content"] for message in messages] == [
        model.instructions,
        "aftr 5",
    ]


def test_slow_request_times_out():
    assert TimeoutModel(str.upper)("a") == "A"
    with pytest.raises(TimeoutError):
        TimeoutModel(lambda note: time.sleep(5), seconds=0.01)("a")


def test_no_new_request_starts_while_timed_out_request_is_in_flight():
    calls, release_event = [], threading.Event()

    def blocking_model(note):
        calls.append(note)
        release_event.wait(60)
        return note

    model = TimeoutModel(blocking_model, seconds=0.5)
    for note in "ab":
        with pytest.raises(TimeoutError):
            model(note)
    release_event.set()
    assert (model("c"), calls) == ("c", ["a", "c"])

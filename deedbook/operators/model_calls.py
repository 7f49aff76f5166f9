"""Call an expensive Python function, such as a language model, from the executors.

Spark may recompute a DataFrame and model output can be nondeterministic, so results are always materialized before use.
Retried tasks resend their requests, so calls are at-least-once, but downstream code only ever sees one response.
"""

import itertools
import math
import time
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedbook.models import LONGEST_OUTAGE, Model
from deedbook.operators.columns import union_by_name
from deedbook.operators.joins import lookup
from deedbook.operators.spread import repartition_across_cores
from deedbook.sources.formats import PARQUET, Written
from deedbook.sources.scratch import materialize, write_scratch

# Retry until both thresholds are reached: attempts per request, and consecutive failures across requests.
LEAST_ATTEMPTS, PATIENCE = 3, 30
# Cap on the exponential backoff between retries, unless the model sets ``longest_pause``.
MAX_PAUSE_SECONDS = 0.05
# Notes per concurrency slot in a checkpoint batch: minutes to an hour of work for a language model.
WAVE_DEPTH = 1_000

_RESPONSE_SCHEMA = pa.schema(
    [("answer", pa.string()), ("error", pa.string()), ("seconds", pa.float64())]
)


class ModelError(RuntimeError):
    """Raised when one or more model requests failed."""


def call_model(
    notes: DataFrame, model: Model, store: Callable[..., Written] = write_scratch
) -> Written:
    """Send one request per ``note``, with up to ``model.concurrency`` in flight (by default, one per core).

    The concurrency limit is divided among the tasks, each of which runs its share in a thread pool. A few cores can
    therefore reach the limit, and it is never exceeded regardless of cluster size.

    Adds ``answer``, ``error`` and ``seconds`` and writes the result using ``store``. Failed requests are retried.
    Exhausting the retries does not fail the task, so other responses are kept; see :func:`raise_on_failed_requests`.
    Once an outage exceeds ``model.longest_outage``, the remaining notes are skipped and marked with an outage error.
    """
    num_cores = notes.sparkSession.sparkContext.defaultParallelism
    concurrency = getattr(model, "concurrency", None) or num_cores
    num_tasks = min(concurrency, num_cores)

    def infer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(
            len(range(TaskContext.get().partitionId(), concurrency, num_tasks))
        ) as pool:
            runner = _RequestRunner(model, pool.map if concurrency > num_tasks else map)
            for batch in batches:
                columns = pa.RecordBatch.from_pylist(
                    runner.request_all(batch["note"].to_pylist()), _RESPONSE_SCHEMA
                ).columns
                yield pa.RecordBatch.from_arrays(
                    batch.columns + columns, batch.schema.names + _RESPONSE_SCHEMA.names
                )

    schema = f"{notes.schema.toDDL()}, answer string, error string, seconds double"
    return store(
        notes.repartition(num_tasks).mapInArrow(infer, schema),
        failed=F.count("error"),
        example=F.max("error"),
    )


def split_into_checkpoint_batches(notes: DataFrame, model: Model) -> list[DataFrame]:
    """Split the notes into batches to process and persist sequentially, so a crash loses at most one batch.

    Each batch has its own directory. A model with no ``concurrency`` scales with the cluster and gets a single batch.
    """
    if not (concurrency := getattr(model, "concurrency", None)):
        return [notes]
    written = write_scratch(notes)
    if (num_batches := math.ceil(written.rows / (concurrency * WAVE_DEPTH))) <= 1:
        return [written.read()]
    partitioned = (
        written.read()
        .withColumn("_wave", F.pmod(F.xxhash64("note"), num_batches))
        .repartition("_wave")
    )
    partition_paths = write_scratch(partitioned, "_wave").partitions().values()
    return [
        PARQUET.read(notes.sparkSession, [path], notes.schema)
        for path in partition_paths
    ]


def raise_on_failed_requests(result: Written) -> None:
    """Raise :class:`ModelError` if the result of :func:`call_model` contains any failed requests."""
    if failed := result.metrics["failed"]:
        raise ModelError(
            f"{failed} of {result.rows} notes are unanswered, for example: {result.metrics['example']}"
        )


def compare_models(cases: DataFrame, models: Mapping[str, Model]) -> DataFrame:
    """Evaluate each model on ``cases``, which pair a ``note`` with its ``accepted`` reference answer.

    ``agreement`` is the exact match rate, and ``similarity`` is the mean of one minus the normalized Levenshtein
    distance. A request that fails after retries scores 0 on both. Models run sequentially so that their latencies are
    comparable.
    """
    responses = union_by_name(
        call_model(cases, model).read().withColumn("model", F.lit(name))
        for name, model in models.items()
    )
    distance = F.levenshtein("answer", "accepted") / F.greatest(
        F.length("answer"), F.length("accepted"), F.lit(1)
    )
    return responses.groupBy("model").agg(
        F.count("*").alias("notes"),
        F.count("error").alias("failures"),
        F.avg(F.col("answer").eqNullSafe(F.col("accepted")).cast("int")).alias(
            "agreement"
        ),
        F.avg(F.coalesce(1 - distance, F.lit(0.0))).alias("similarity"),
        F.avg("seconds").alias("mean_seconds"),
        F.percentile_approx("seconds", 0.95).alias("p95_seconds"),
    )


def map_distinct(
    df: DataFrame,
    col_name: str,
    func: Callable[[list[str]], Sequence[str]],
    batch_size: int = 10,
) -> DataFrame:
    """Add ``<col_name>_normalized`` by applying ``func`` to distinct non-null values, at most ``batch_size`` per call."""

    def normalize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            outputs = []
            for values in itertools.batched(batch[col_name].to_pylist(), batch_size):
                results = func(list(values))
                if len(results) != len(values):
                    raise ValueError(
                        f"A batch of {len(values)} values came back with {len(results)}"
                    )
                outputs.extend(results)
            yield batch.append_column(
                f"{col_name}_normalized", pa.array(outputs, pa.string())
            )

    values = repartition_across_cores(df.select(col_name).dropna().distinct())
    return lookup(
        df,
        materialize(
            values.mapInArrow(
                normalize, f"{col_name} string, {col_name}_normalized string"
            )
        ),
        [col_name],
    )


class _RequestRunner:
    """Run one task's requests with retries and a circuit breaker. ``map_func`` must behave like ``map``."""

    def __init__(
        self, model: Model, map_func: Callable[[Callable, Iterable], Iterable]
    ):
        self._model, self._run_all = model, map_func
        self._longest_pause = getattr(model, "longest_pause", None) or MAX_PAUSE_SECONDS
        self._longest_outage = getattr(model, "longest_outage", None) or LONGEST_OUTAGE
        self._last_sign_of_life = time.monotonic()
        self._last_error = None
        self._has_given_up = False

    def request_all(self, notes: Sequence[str]) -> list[dict]:
        """Return each note's final response. Retries run in rounds, so a brief outage does not block other notes."""
        if not self._has_given_up:
            # Reset the outage timer: time spent retrying the previous batch's permanent failures is not an outage.
            self._last_sign_of_life = time.monotonic()
        responses = list(self._run_all(self._request, notes))
        self._has_given_up = self._is_out()
        failed_indices = [
            i for i, response in enumerate(responses) if "error" in response
        ]
        attempts = 1
        backoff = self._longest_pause / 32
        consecutive_failures = _count_trailing_failures(responses, 0)
        while (
            failed_indices
            and not self._is_out()
            and (attempts < LEAST_ATTEMPTS or consecutive_failures < PATIENCE)
        ):
            time.sleep(backoff)
            retry_responses = list(
                self._run_all(self._request, [notes[i] for i in failed_indices])
            )
            for i, response in zip(failed_indices, retry_responses):
                responses[i] = response
            failed_indices = [i for i in failed_indices if "error" in responses[i]]
            attempts = attempts + 1
            backoff = min(2 * backoff, self._longest_pause)
            consecutive_failures = _count_trailing_failures(
                retry_responses, consecutive_failures
            )
        return responses

    def _is_out(self) -> bool:
        return (
            bool(self._last_error)
            and time.monotonic() - self._last_sign_of_life > self._longest_outage
        )

    def _request(self, note: str) -> dict:
        if self._is_out():
            return {
                "error": f"not sent after {self._longest_outage} s without an answer: {self._last_error}"
            }
        start_time = time.monotonic()
        try:
            answer = self._model(note)
            response = (
                {"answer": answer}
                if isinstance(answer, str)
                else {"error": f"The answer {answer!r} is no text"}
            )
        except Exception as error:
            response = {"error": repr(error)}
        if "answer" in response:
            self._last_sign_of_life = time.monotonic()
        self._last_error = response.get("error")
        return response | {"seconds": time.monotonic() - start_time}


def _count_trailing_failures(responses: Sequence[dict], initial_count: int) -> int:
    return reduce(
        lambda count, response: count + 1 if "error" in response else 0,
        responses,
        initial_count,
    )

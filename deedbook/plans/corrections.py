"""Queries that correct call-time notes with a model and maintain the correction cache.

Each query that calls a model takes it as an argument. The defaults are stubs that need no server.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedbook.entities import CORRECTION, NOTE
from deedbook.functions.text import has_text
from deedbook.jobs import corrections
from deedbook.models import Model, TimeoutModel, trim_and_lower
from deedbook.operators import correction, model_calls
from deedbook.operators.cleaning import tidy_text
from deedbook.operators.columns import map_as_text
from deedbook.plans.inputs import read_current, read_input, create_temp_warehouse
from deedbook.sources.csv_export import append_csv, overwrite_csv
from deedbook.sources.formats import CSV
from deedbook.sources.scratch import create_scratch_dir
from deedbook.sources.table import Table

# Leaving every note unchanged is the baseline for model comparisons.
STAND_INS = {"trim_and_lower": trim_and_lower, "unchanged": str}


def cached_correct(
    spark: SparkSession, data_dir: str, model: Model = trim_and_lower
) -> DataFrame:
    """Correct each note in the landing table from the cache, calling the model on a cache miss."""
    cache = create_temp_warehouse(spark, data_dir, "correction_cache").cache
    corrected = corrections.apply_corrections(
        cache, _read_landed_notes(spark, data_dir), NOTE, model
    )
    return corrected.select("row_no", "corrected", "origin")


def dictionary_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the cached correction for each note in the landing table (null on a miss) without calling a model."""
    return correction.with_cached_answers(
        _read_landed_notes(spark, data_dir),
        NOTE,
        _read_cache(spark, data_dir),
        CORRECTION,
    )


def model_correct(
    spark: SparkSession,
    data_dir: str,
    model: Model = trim_and_lower,
    answers: Table | None = None,
    requests: int = 16,
) -> DataFrame:
    """Correct each distinct note in the landing table with the model.

    Requests time out after two minutes and are retried on failure. ``requests`` sets the concurrency, unless the model
    defines its own. The query fails if any note gets no response. Responses received so far are saved in ``answers``,
    so a rerun can resume from there.
    """
    answers = answers or create_temp_warehouse(spark, data_dir).cache
    notes = (
        _read_landed_notes(spark, data_dir).select(NOTE).where(has_text(F.col(NOTE)))
    )
    corrections.fill_cache(
        answers, notes, NOTE, TimeoutModel(model, concurrency=requests)
    )
    return correction.with_cached_answers(
        notes.distinct(), NOTE, answers.read(), CORRECTION
    )


def model_comparison(
    spark: SparkSession, data_dir: str, models: Mapping[str, Model] = STAND_INS
) -> DataFrame:
    """Compare the models' accuracy and speed, using the cached corrections as ground truth."""
    eval_cases = correction.answers(_read_cache(spark, data_dir)).withColumnRenamed(
        "answer", "accepted"
    )
    return model_calls.compare_models(eval_cases, models)


def correction_audit(
    spark: SparkSession, data_dir: str, model: Model = trim_and_lower
) -> DataFrame:
    """Return each current lead's note before and after correction, for manual review."""
    leads = read_current(spark, data_dir, "leads_history").where(has_text(F.col(NOTE)))
    cache = create_temp_warehouse(spark, data_dir, "correction_cache").cache
    return corrections.apply_corrections(cache, leads, NOTE, model).selectExpr(
        "id",
        "src_id",
        NOTE,
        f"corrected AS new_{NOTE}",
        "origin",
        f"corrected <> {NOTE} AS changed",
    )


def rebuild_cache(
    spark: SparkSession, data_dir: str, model: Model = trim_and_lower
) -> DataFrame:
    """Build a new cache by rerunning the model on every cached note, and return the old and new corrections."""
    return corrections.rebuild_cache(
        _read_cache(spark, data_dir),
        create_temp_warehouse(spark, data_dir).cache,
        model,
    )


def batch_normalize(
    spark: SparkSession,
    data_dir: str,
    function: Callable[[list[str]], Sequence[str]] = lambda notes: [
        trim_and_lower(note) for note in notes
    ],
    batch_size: int = 10,
) -> DataFrame:
    """Apply an expensive batch function to the notes in the landing table and return each note with its result."""
    return model_calls.map_distinct(
        _read_landed_notes(spark, data_dir), NOTE, function, batch_size
    )


def cache_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the cache to one entry per note and report inconsistent model responses."""
    return corrections.compact_cache(
        create_temp_warehouse(spark, data_dir, "correction_cache").cache
    )


def cache_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch's cache hit rate and the number of model requests needed to load it."""
    note_counts = (
        read_input(spark, data_dir, "leads_landing")
        .groupBy("loaded_at", NOTE)
        .agg(F.count("*").alias("rows"))
    )
    notes = map_as_text(note_counts, tidy_text, [NOTE]).withColumnRenamed(NOTE, "note")
    return correction.compute_cache_coverage(
        notes, _read_cache(spark, data_dir), "loaded_at"
    )


def frequent_cache_misses(
    spark: SparkSession, data_dir: str, share: float = 0.002
) -> DataFrame:
    """Return the most frequent uncached notes, so that they can be corrected first. Counts are exact."""
    frequent_misses = correction.find_frequent_misses(
        _read_landed_notes(spark, data_dir), NOTE, _read_cache(spark, data_dir), share
    )
    return frequent_misses.selectExpr(
        f"note AS {NOTE}", "rows AS estimated_rows", "miss_rows"
    )


def cache_csv_export(
    spark: SparkSession, data_dir: str, model: Model = trim_and_lower
) -> DataFrame:
    """Export the cache to CSV, append new corrections for the landing table's notes, and read the files back."""
    cache = create_temp_warehouse(spark, data_dir, "correction_cache").cache
    export_dir = create_scratch_dir(spark, "export")
    entries = cache.read().select(NOTE, CORRECTION)
    overwrite_csv(entries, export_dir)
    append_csv(
        corrections.fill_cache(cache, _read_landed_notes(spark, data_dir), NOTE, model),
        export_dir,
    )
    return CSV.read(spark, [export_dir], entries.schema)


def _read_landed_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "leads_landing").select("row_no", NOTE)


def _read_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "correction_cache")

"""Jobs that populate, rebuild and compact the persistent correction cache."""

import logging
from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from deedbook.entities import CACHE_SCHEMA, CORRECTION, NOTE
from deedbook.models import Model
from deedbook.operators.columns import add_missing_columns
from deedbook.operators.correction import (
    compact_entries,
    find_cache_misses,
    trace_corrections,
)
from deedbook.operators.joins import lookup
from deedbook.operators.keys import next_surrogate_id
from deedbook.operators.model_calls import (
    call_model,
    split_into_checkpoint_batches,
    raise_on_failed_requests,
)
from deedbook.operators.spread import coalesce_if_tiny
from deedbook.sources.formats import Written
from deedbook.sources.scratch import materialize
from deedbook.sources.table import Table

log = logging.getLogger(__name__)


def fill_cache(
    cache: Table, df: DataFrame, col_name: str, model: Model, **labels: Column
) -> DataFrame:
    """Query the model once for each distinct column value that is a cache miss.

    Appends the responses to the cache, with any ``labels`` as extra columns, and returns them. If any request fails,
    successful responses are cached before ``ModelError`` is raised, so the next run queries only the remaining values.
    """
    batches = split_into_checkpoint_batches(
        find_cache_misses(df, col_name, cache.read()).select("note"), model
    )
    folders = [_query_model_and_cache(cache, batch, model, labels) for batch in batches]
    return cache.file_format.read(cache.spark, folders, CACHE_SCHEMA).select(
        NOTE, CORRECTION
    )


def apply_corrections(
    cache: Table, df: DataFrame, col_name: str, model: Model
) -> DataFrame:
    """Add a column's ``corrected`` value and its ``origin`` (cache, model or blank), populating the cache on misses."""
    cached_df = cache.read()
    return trace_corrections(
        df, col_name, cached_df, fill_cache(cache, df, col_name, model)
    )


def rebuild_cache(entries: DataFrame, target: Table, model: Model) -> DataFrame:
    """Re-query the model once per distinct note and overwrite ``target`` with the updated entries.

    Returns the entries with their ``old_correction`` and a ``changed`` flag. If a request fails, ``target`` is left
    unchanged. Responses are checkpointed in ``<target>_answers``, so the next run queries only the remaining notes.
    """
    old_df = entries.where(F.col(NOTE).isNotNull()).select(
        "seq", NOTE, F.col(CORRECTION).alias("old_correction")
    )
    checkpoint = Table(target.spark, f"{target.path}_answers", CACHE_SCHEMA)
    pending_df = (
        old_df.select(NOTE)
        .distinct()
        .join(checkpoint.read().dropna(), NOTE, "left_anti")
    )
    for batch in split_into_checkpoint_batches(pending_df.toDF("note"), model):
        _query_model_and_cache(checkpoint, batch, model, {})
    rebuilt_df = materialize(
        lookup(old_df, checkpoint.read().select(NOTE, CORRECTION).dropna(), [NOTE])
    )
    target.replace(rebuilt_df.drop("old_correction"))
    checkpoint.truncate()
    return rebuilt_df.withColumn(
        "changed", ~F.col(CORRECTION).eqNullSafe(F.col("old_correction"))
    )


def compact_cache(cache: Table) -> DataFrame:
    """Compact the cache to its effective entries. Returns them with their total and distinct response counts."""
    compacted_df = materialize(compact_entries(cache.read()))
    cache.replace(compacted_df.select("seq", NOTE, CORRECTION))
    return compacted_df


def _query_model_and_cache(
    cache: Table, notes: DataFrame, model: Model, labels: Mapping[str, Column]
) -> str:
    """Query the model, cache its responses and return the folder containing the new entries."""
    base = cache.pointer()
    entries = cache.read(base)
    first_seq = next_surrogate_id(coalesce_if_tiny(entries), "seq").scalar()

    def write_responses(responses_df: DataFrame, **metrics: Column) -> Written:
        new_entries = responses_df.withColumnsRenamed(
            {"note": NOTE, "answer": CORRECTION}
        )
        numbered_df = new_entries.withColumns(
            {"seq": F.monotonically_increasing_id() + first_seq, **labels}
        )
        return cache.draft(numbered_df, **metrics)

    # A failed request produces an entry with a null correction, which is treated as a cache miss.
    responses = call_model(notes, model, write_responses)
    if responses.rows > responses.metrics["failed"]:
        schema = add_missing_columns(
            entries, StructType([responses.schema[label] for label in labels])
        ).schema
        folders = {**base.folders, f"after-{base.state}": responses.folder}
        cache.publish(
            base, cache.checked(replace(base, schema=schema, folders=folders))
        )
    log.info("Asked the model about %d notes", responses.rows)
    raise_on_failed_requests(responses)
    return responses.folder

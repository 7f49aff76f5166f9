"""Test that a load's shuffle volume scales with the batch, not with the history or the correction cache."""

import pytest

from deedbook.entities import CACHE_SCHEMA, LEADS, NOTE
from deedbook.jobs.stages import clean_and_correct
from deedbook.operators import correction, key_filter, spread
from deedbook.operators.changes import compute_delta
from deedbook.operators.history_analysis import find_integrity_issues
from deedbook.session import overridden
from deedbook.sources import buckets
from deedbook.sources.scratch import materialize
from tests.samples import make_delivery
from tests.support import create_df, count_shuffled_rows, collect_sorted_tuples


@pytest.fixture(autouse=True)
def nothing_is_small(spark, monkeypatch):
    monkeypatch.setattr(spread, "TINY_BYTES", 0)
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.mark.parametrize("broadcast_keys", [1, 1_000], ids=["bloom", "exact"])
def test_split_by_keys_does_not_drop_or_duplicate_rows(
    spark, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(key_filter, "MAX_BROADCAST_KEYS", broadcast_keys)
    df = materialize(spark.range(4_000).selectExpr("nullif(id % 2000, 7) AS key"))
    candidates_df, unmatched_df = key_filter.split_by_keys(
        df, "key", spark.range(100), 100
    )
    assert collect_sorted_tuples(
        candidates_df.union(unmatched_df)
    ) == collect_sorted_tuples(df)
    assert unmatched_df.where("key < 100").isEmpty() and candidates_df.count() < 300


def test_wide_batch_with_quarter_of_keys_does_not_shuffle_unmatched_rows(spark):
    source_df = spark.range(8_000).selectExpr("id", "sha2(string(id), 256) AS text")
    history_df = materialize(
        source_df.selectExpr(
            "*", "id AS src_id", "true AS is_current", "1L AS version_id"
        )
    )
    batch_df = materialize(
        source_df.where("id % 4 = 0").selectExpr(
            "id", "id AS row_no", "if(id = 8, '', text) AS text"
        )
    )
    delta_df = compute_delta(batch_df, history_df, batch_rows=2_000)
    assert count_shuffled_rows(delta_df) < 12_000
    assert collect_sorted_tuples(delta_df, "src_id", "version_id") == [(8, 2)]


def test_correction_join_shuffles_only_when_batch_corrections_exceed_broadcast_limit(
    spark, warehouse, monkeypatch
):
    def clean_batch():
        return clean_and_correct(warehouse, LEADS, landing_df, str.upper)

    warehouse.cache.replace(
        create_df(
            spark,
            [(1, "Noon", "old"), (2, "Noon", "12:00"), (3, "Dawn", "5:00")],
            CACHE_SCHEMA,
        )
    )
    landing_df = make_delivery(
        spark,
        LEADS,
        1,
        *({"id": n, NOTE: ["noon", "dusk", None][n % 3]} for n in range(90)),
    )
    expected = [(n, ["12:00", "DUSK", ""][n % 3]) for n in range(90)]
    assert count_shuffled_rows(cleaned_df := clean_batch()) == 90
    assert collect_sorted_tuples(cleaned_df, "id", NOTE) == expected
    monkeypatch.setattr(correction, "MAX_BROADCAST_BYTES", 0)
    assert count_shuffled_rows(cleaned_df := clean_batch()) > 180
    assert collect_sorted_tuples(cleaned_df, "id", NOTE) == expected

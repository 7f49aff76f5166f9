"""Test streaming queries with incremental input, failures and restarts. The corrupt uploads are synthetic."""

import os
import time
import uuid
from functools import reduce

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from deedbook.entities import LEADS, NOTE, SALES
from deedbook.jobs.rollback import roll_back
from deedbook.operators.history_analysis import find_integrity_issues
from deedbook.streaming.history import stream_history
from deedbook.streaming.inbox import Inbox, await_all, watch_deliveries
from deedbook.streaming.landing import (
    first_sightings,
    stream_corrections,
    stream_deduplicated_rows,
    read_streamed_corrections,
)
from deedbook.streaming.summary import SUMMARY_TABLE, stream_summary
from deedbook.streaming.uploads import stream_latest_uploads
from tests.samples import RecordingModel, day, make_delivery, stopped_before_publishing
from tests.support import collect_sorted_tuples
from tests.workbook_builder import workbook


@pytest.fixture
def inboxes(tmp_path):
    for entity in (LEADS, SALES):
        (tmp_path / entity.name).mkdir()
    return {entity: Inbox(str(tmp_path / entity.name)) for entity in (LEADS, SALES)}


@pytest.fixture
def deliver(spark, inboxes):
    def write_delivery(entity, day_number, *rows):
        make_delivery(spark, entity, day_number, *rows).write.parquet(
            f"{inboxes[entity].path}/{uuid.uuid4().hex}"
        )

    return write_delivery


def test_backlog_is_read_in_place_with_one_micro_batch_per_delivery(
    spark, warehouse, inboxes
):
    def process_delivery(delivery):
        assert all(inboxes[SALES].path in file for file in delivery.rows().inputFiles())
        processed.append(
            (
                delivery.number,
                delivery.loaded_at,
                collect_sorted_tuples(delivery.rows(), "id"),
            )
        )

    # Each of the two directories contains a single file with half of every delivery.
    for key, directory in enumerate(["north [1] 100%", "south {a,b}+*"]):
        partial_deliveries_df = reduce(
            DataFrame.union,
            (
                make_delivery(spark, SALES, day_number, {"id": key})
                for day_number in range(6, 0, -1)
            ),
        )
        partial_deliveries_df.coalesce(1).write.parquet(
            f"{inboxes[SALES].path}/{directory}"
        )
    processed = []
    await_all(
        streams := watch_deliveries(
            warehouse, inboxes[SALES], SALES, "test", process_delivery
        )
    )
    assert processed == [
        (batch_id, day(batch_id + 1), [(0,), (1,)]) for batch_id in range(6)
    ]
    assert [progress.batchId for progress in streams.deliveries.recentProgress] == list(
        range(6)
    )


def test_restarted_stream_reloads_rolled_back_deliveries(
    spark, warehouse, inboxes, deliver
):
    for day_number in (1, 2, 3):
        deliver(SALES, day_number, {"id": 1, "unit_value": float(day_number)})
    await_all(stream_history(warehouse, SALES, inboxes[SALES]))
    original_rows = collect_sorted_tuples(warehouse.history(SALES).read())
    assert roll_back(spark, warehouse.root, day(1))["sales"].removed == 2
    await_all(stream_history(warehouse, SALES, inboxes[SALES]))
    assert collect_sorted_tuples(warehouse.history(SALES).read()) == original_rows


def test_bad_delivery_can_be_rolled_back_and_withdrawn_with_older_deliveries_archived(
    spark, warehouse, inboxes
):
    inbox = inboxes[SALES]
    for day_number in (1, 2, 3):
        make_delivery(spark, SALES, day_number, {"id": day_number}).write.parquet(
            f"{inbox.path}/day-{day_number}"
        )
    await_all(stream_history(warehouse, SALES, inbox))
    roll_back(spark, warehouse.root, day(1))
    for day_number in (1, 2):
        os.rename(
            f"{inbox.path}/day-{day_number}", f"{inbox.path}-archive-{day_number}"
        )
    with pytest.raises(StreamingQueryException, match="day-2"):
        await_all(stream_history(warehouse, SALES, inbox))
    await_all(stream_history(warehouse, SALES, Inbox(inbox.path, allow_withdrawn=True)))
    assert collect_sorted_tuples(warehouse.history(SALES).read(), "id", "src_id") == [
        (1, 1),
        (2, 3),
    ]


def test_stream_applies_each_delivery_exactly_once_after_crash_mid_backlog(
    warehouse, inboxes, deliver
):
    for day_number in (3, 1, 2):
        deliver(
            SALES, day_number, {"id": 1, "unit_value": float(day_number)}, {"id": None}
        )
    with stopped_before_publishing("sales_history", after=2), pytest.raises(
        StreamingQueryException
    ):
        await_all(stream_history(warehouse, SALES, inboxes[SALES]))
    await_all(stream_history(warehouse, SALES, inboxes[SALES]))
    assert collect_sorted_tuples(
        warehouse.history(SALES).read(), "id", "unit_value", "effective_start_date"
    ) == [(day_number, float(day_number), day(day_number)) for day_number in (1, 2, 3)]
    assert collect_sorted_tuples(warehouse.rejected(SALES).read(), "row_no") == [
        (101,),
        (201,),
        (301,),
    ]


def test_late_arriving_delivery_preserves_history_integrity(
    warehouse, inboxes, deliver
):
    for day_number in (2, 1):
        deliver(SALES, day_number, {"id": 1, "unit_value": float(day_number)})
        await_all(stream_history(warehouse, SALES, inboxes[SALES]))
    history_df = warehouse.history(SALES).read()
    assert collect_sorted_tuples(history_df, "version_id", "unit_value") == [
        (1, 2.0),
        (2, 1.0),
    ]
    assert find_integrity_issues(history_df).isEmpty()


def test_model_failure_does_not_block_earlier_deliveries(
    warehouse, inboxes, deliver, tmp_path
):
    deliver(LEADS, 1, {"id": 1, NOTE: "noon"})
    deliver(LEADS, 2, {"id": 2, NOTE: "dusk"})
    with pytest.raises(StreamingQueryException, match="no reply"):
        await_all(
            stream_history(
                warehouse,
                LEADS,
                inboxes[LEADS],
                RecordingModel(tmp_path / "a", refuses="Dusk"),
            )
        )
    assert collect_sorted_tuples(warehouse.history(LEADS).read(), NOTE) == [("NOON",)]
    await_all(stream_history(warehouse, LEADS, inboxes[LEADS], str.upper))
    assert collect_sorted_tuples(warehouse.history(LEADS).read(), NOTE) == [
        ("DUSK",),
        ("NOON",),
    ]
    assert warehouse.stage(LEADS, "cleaned").unused_folders() == []


@pytest.mark.usefixtures("eight_buckets")
def test_summary_does_not_rewrite_files_for_unchanged_leads(
    warehouse, inboxes, deliver
):
    files_per_run = []
    for day_number in (1, 2):
        deliver(LEADS, day_number, {"id": day_number})
        await_all(*stream_summary(warehouse, inboxes[LEADS], inboxes[SALES], str.upper))
        files_per_run.append(
            collect_sorted_tuples(
                warehouse.table(SUMMARY_TABLE).read(), "lead_id", "_metadata.file_path"
            )
        )
    assert len(files_per_run[1]) == 2 and files_per_run[1][0] == files_per_run[0][0]


@pytest.mark.usefixtures("eight_buckets")
def test_summary_tracks_sale_that_arrives_before_its_lead_and_is_reassigned(
    warehouse, inboxes, deliver
):
    def refresh_summary():
        await_all(*stream_summary(warehouse, inboxes[LEADS], inboxes[SALES], str.upper))
        return collect_sorted_tuples(
            warehouse.table(SUMMARY_TABLE).read(), "lead_id", "sales_ids"
        )

    deliver(SALES, 1, {"id": 7, "lead_id": 1})
    assert refresh_summary() == []
    deliver(LEADS, 2, {"id": 1}, {"id": 2})
    assert refresh_summary() == [(1, "[7]"), (2, "[null]")]
    deliver(SALES, 3, {"id": 7, "lead_id": 2})
    with stopped_before_publishing(SUMMARY_TABLE), pytest.raises(
        StreamingQueryException
    ):
        refresh_summary()
    assert refresh_summary() == [(1, "[null]"), (2, "[7]")]
    deliver(SALES, 4, {"id": 7, "lead_id": 1})
    assert refresh_summary() == [(1, "[7]"), (2, "[null]")]
    deliver(SALES, 5, {"id": 8, "lead_id": 1})
    assert refresh_summary() == [(1, "[7,8]"), (2, "[null]")]


def test_polling_stream_ingests_new_deliveries_while_running(
    spark, warehouse, inboxes, tmp_path
):
    streams = stream_deduplicated_rows(
        warehouse, SALES, Inbox(inboxes[SALES].path, poll_every="100 milliseconds")
    )
    try:
        assert {stream.id for stream in streams} <= {
            query.id for query in spark.streams.active
        }
        for day_number in (1, 2):
            make_delivery(
                spark, SALES, day_number, {"id": 1}, {"id": day_number}
            ).write.parquet(str(tmp_path / "outgoing"))
            (tmp_path / "outgoing").rename(tmp_path / SALES.name / f"day-{day_number}")
            wait_until(
                lambda expected_count=day_number: first_sightings(warehouse, SALES)
                .read()
                .count()
                == expected_count
            )
    finally:
        for stream in streams:
            stream.stop()


def wait_until(condition, timeout_seconds=120):
    deadline = time.monotonic() + timeout_seconds
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.2)


def test_stream_deduplicates_rows_across_deliveries_and_restarts(
    warehouse, inboxes, deliver
):
    deliver(LEADS, 1, {"id": 1, "budget": float("nan")}, {"id": 1}, {"id": None})
    deliver(LEADS, 2, {"id": 1}, {"id": 1, "location": ""})
    with stopped_before_publishing("first_sightings", after=1), pytest.raises(
        StreamingQueryException
    ):
        await_all(stream_deduplicated_rows(warehouse, LEADS, inboxes[LEADS]))
    deliver(LEADS, 30, {"id": None}, {"id": 2})
    await_all(stream_deduplicated_rows(warehouse, LEADS, inboxes[LEADS]))
    assert collect_sorted_tuples(
        first_sightings(warehouse, LEADS).read(), "row_no"
    ) == [(100,), (102,), (201,), (3001,)]


def test_restart_skips_model_calls_for_cached_corrections(
    warehouse, inboxes, deliver, tmp_path
):
    deliver(LEADS, 1, {NOTE: "noon"})
    deliver(LEADS, 2, {NOTE: " NOON"}, {NOTE: "dusk"}, {NOTE: "dawn"}, {NOTE: "--"})
    with pytest.raises(StreamingQueryException, match="no reply"):
        await_all(
            stream_corrections(
                warehouse,
                LEADS,
                inboxes[LEADS],
                RecordingModel(tmp_path / "a", refuses="Dusk"),
            )
        )
    model = RecordingModel(tmp_path / "b")
    await_all(stream_corrections(warehouse, LEADS, inboxes[LEADS], model))
    assert model.requests() == ["Dusk"]
    expected = [("Dawn", day(2)), ("Dusk", day(2)), ("Noon", day(1))]
    assert (
        collect_sorted_tuples(
            read_streamed_corrections(warehouse), NOTE, "first_loaded_at"
        )
        == expected
    )


def test_late_arriving_workbook_inserts_new_keys_without_overwriting(
    warehouse, inboxes, tmp_path
):
    def upload(filename, day_number, content):
        (path := tmp_path / SALES.name / filename).write_bytes(content)
        os.utime(path, (day(day_number).timestamp(),) * 2)

    def build_sales_workbook(*rows):
        return workbook({SALES.sheet: [["id", "lead_id"], *rows]})

    upload("newer.xlsx", 30, build_sales_workbook([1, 10], [1, 11]))
    upload("empty.xlsx", 30, b"")
    await_all(stream_latest_uploads(warehouse, SALES, inboxes[SALES]))
    upload("older.xlsx", 1, build_sales_workbook([1, 20], [2, 21], [None, 22]))
    upload("junk.xlsx", 1, b"not a workbook")
    await_all(stream_latest_uploads(warehouse, SALES, inboxes[SALES]))
    assert collect_sorted_tuples(
        warehouse.table("sales_latest_uploads").read(), "id", "lead_id"
    ) == [(1, 11), (2, 21)]
    skipped_files = collect_sorted_tuples(
        warehouse.table("sales_skipped_uploads").read(), "file"
    )
    assert sorted(os.path.basename(file) for (file,) in skipped_files) == [
        "empty.xlsx",
        "junk.xlsx",
    ]

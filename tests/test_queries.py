"""Test every catalog query on full tables against reference SQL, a Python reference implementation or an error bound."""

import math
import shutil
from bisect import bisect_left, bisect_right
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path
from statistics import fmean

import duckdb
import pytest

from deedbook.entities import LEADS, SALES
from deedbook.operators.model_calls import ModelError
from deedbook.operators.prediction import LEAD_FEATURES, UNIT_FEATURES
from deedbook.plans import corrections, predictions, quality, reports
from deedbook.plans.catalog import all_queries
from tests.by_hand import queries as by_hand
from tests.by_hand.values import is_missing
from tests.by_hand.warehouse import answers, current, group_by, load, summary
from tests.rough_tables import write_tables
from tests.support import TABLES, assert_same_rows, records, table


def find_reference_sql(query):
    module = f"{query.__module__}_sql"
    return find_spec(module) and getattr(
        import_module(module), query.__name__.upper(), None
    )


QUERIES = all_queries()
SQL = {
    name: sql for name, query in QUERIES.items() if (sql := find_reference_sql(query))
}
BY_HAND = {name: getattr(by_hand, name) for name in QUERIES if hasattr(by_hand, name)}


def test_every_query_has_reference_or_dedicated_test():
    assert [
        name
        for name in QUERIES
        if name not in SQL | BY_HAND and f"test_{name}" not in globals()
    ] == []


def test_every_query_is_documented():
    docs_text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in QUERIES if f"| `{name}` |" not in docs_text] == []


def compute_expected_rows(name, data_dir):
    if name in BY_HAND:
        return BY_HAND[name](data_dir)
    connection = duckdb.connect()
    for view in TABLES:
        connection.execute(
            f"CREATE VIEW {view} AS SELECT * FROM '{data_dir}/{view}.parquet'"
        )
    result = connection.sql(SQL[name])
    return [dict(zip(result.columns, row)) for row in result.fetchall()]


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Return a future for each selected query's rows. Queries run concurrently because planning dominates on small tables."""
    names = {
        test.callspec.params["name"]
        for test in request.session.items
        if test.originalname == "test_query"
    }

    def run_query(name):
        return records(QUERIES[name](spark, data_dir))

    with ThreadPoolExecutor(5) as pool:
        return {
            name: pool.submit(run_query, name) for name in sorted(names, reverse=True)
        }


@pytest.mark.parametrize("name", SQL | BY_HAND)
def test_query(results, data_dir, name):
    assert_same_rows(results[name].result(), compute_expected_rows(name, data_dir))


def test_missing_cache_and_history_tables_default_to_empty(
    spark, small_data_dir, tmp_path
):
    landing = {
        name: table(small_data_dir, name) for name in ("leads_landing", "sales_landing")
    }
    for name in landing:
        shutil.copyfile(
            f"{small_data_dir}/{name}.parquet", tmp_path / f"{name}.parquet"
        )
    expected = summary(
        load([], landing["leads_landing"], LEADS),
        load([], landing["sales_landing"], SALES),
    )
    assert_same_rows(QUERIES["warehouse_daily_run"](spark, str(tmp_path)), expected)


def test_summary_view_reflects_file_changes_after_creation(
    spark, rough_data_dir, tmp_path
):
    for name in ("leads_history", "sales_history"):
        shutil.copyfile(
            f"{rough_data_dir}/{name}.parquet", tmp_path / f"{name}.parquet"
        )
    assert_same_rows(
        reports.lead_to_sale_summary(spark, str(tmp_path)),
        spark.table("lead_to_sale_summary"),
    )
    write_tables(tmp_path, {"leads_history": table(rough_data_dir, "leads_history")})
    assert {
        row["sales_count"] for row in records(spark.table("lead_to_sale_summary"))
    } == {0}


def test_approx_distinct_profile(spark, data_dir):
    landing = table(data_dir, "leads_landing")
    groups = {None: landing, **group_by(landing, "loaded_at")}
    profiles = records(quality.approx_distinct_profile(spark, data_dir))
    assert (
        len({(profile["column_name"], profile["loaded_at"]) for profile in profiles})
        == len(profiles)
        == 5 * len(groups)
    )
    for profile in profiles:
        values = [
            row[profile["column_name"]]
            for row in groups[profile["loaded_at"]]
            if row[profile["column_name"]] is not None
        ]
        assert profile["value_rows"] == len(values)
        assert profile["distinct_estimate"] == pytest.approx(
            len(set(values)), rel=0.05, abs=2 if values else 0
        )


def test_approx_value_quantiles(spark, data_dir):
    sales_with_value = [
        sale
        for sale in current(table(data_dir, "sales_history"))
        if not is_missing(sale["unit_value"])
    ]
    groups = group_by(sales_with_value, "property_type")
    rows = records(reports.approx_value_quantiles(spark, data_dir))
    assert sorted(row["property_type"] for row in rows) == sorted(groups)
    for row in rows:
        values = sorted(sale["unit_value"] for sale in groups[row["property_type"]])
        assert row["value_count"] == len(values)
        for name, quantile in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items():
            min_rank = math.floor((quantile - 0.005) * len(values))
            max_rank = math.ceil((quantile + 0.005) * len(values))
            assert row[name] in values[max(min_rank - 1, 0) : max_rank]


def test_model_correct(spark, data_dir):
    notes = {row["best_time_to_call"] for row in table(data_dir, "leads_landing")} - {
        None,
        "",
    }
    expected = [
        {"best_time_to_call": note, "correction_best_time_to_call": note.upper()}
        for note in notes
    ]
    assert_same_rows(corrections.model_correct(spark, data_dir, str.upper), expected)


def test_model_correct_raises_on_missing_response(spark, rough_data_dir):
    with pytest.raises(ModelError):
        corrections.model_correct(
            spark, rough_data_dir, lambda note: None if note == "Park" else note
        )


def test_model_comparison(spark, small_data_dir):
    cached_corrections = answers(table(small_data_dir, "correction_cache"))
    models = corrections.STAND_INS | {"perfect": cached_corrections.get}
    scores = {
        row["model"]: row
        for row in records(corrections.model_comparison(spark, small_data_dir, models))
    }
    assert scores["perfect"]["agreement"] == scores["perfect"]["similarity"] == 1
    assert scores["perfect"]["similarity"] > scores["unchanged"]["similarity"] + 0.1
    assert scores["unchanged"]["agreement"] == pytest.approx(
        fmean(correction == note for note, correction in cached_corrections.items())
    )
    assert all(
        row["failures"] == 0 and row["mean_seconds"] > 0 for row in scores.values()
    )


def compute_auc(scores_and_labels):
    positives, negatives = (
        sorted(score for score, label in scores_and_labels if label == target)
        for target in (True, False)
    )
    twice_u_statistic = sum(
        bisect_left(negatives, score) + bisect_right(negatives, score)
        for score in positives
    )
    return twice_u_statistic / (2 * len(positives) * len(negatives))


def assert_depends_only_on(features, rows, outputs):
    output_by_features = {}
    for row, output in zip(rows, outputs, strict=True):
        assert (
            output_by_features.setdefault(
                tuple(repr(row[name]) for name in features), output
            )
            == output
        )


def test_lead_conversion_model(spark, data_dir):
    leads = {lead["src_id"]: lead for lead in current(table(data_dir, "leads_history"))}
    converted_lead_ids = {
        sale["lead_id"] for sale in current(table(data_dir, "sales_history"))
    }
    rows = records(predictions.lead_conversion_model(spark, data_dir))
    labels = [(row["lead_id"], row["converted"], row["held_out"]) for row in rows]
    assert sorted(labels) == [
        (key, key in converted_lead_ids, key % 5 == 0) for key in sorted(leads)
    ]
    assert all(0 <= row["score"] <= 1 for row in rows)
    assert_depends_only_on(
        LEAD_FEATURES,
        (leads[row["lead_id"]] for row in rows),
        (row["score"] for row in rows),
    )


def test_lead_scores_meet_source_conversion_rate_baseline_on_holdout(
    spark, large_data_dir
):
    source_by_lead_id = {
        lead["src_id"]: lead["lead_source"] or ""
        for lead in current(table(large_data_dir, "leads_history"))
    }
    rows = records(predictions.lead_conversion_model(spark, large_data_dir))
    splits = group_by(
        (row | {"source": source_by_lead_id[row["lead_id"]]} for row in rows),
        "held_out",
    )
    conversion_rates = {
        name: fmean(row["converted"] for row in group)
        for name, group in group_by(splits[False], "source").items()
    }
    baseline_auc = compute_auc(
        [(conversion_rates[row["source"]], row["converted"]) for row in splits[True]]
    )
    assert (
        compute_auc([(row["score"], row["converted"]) for row in splits[True]])
        >= baseline_auc
    )


def test_unit_value_model(spark, data_dir):
    sales = {sale["id"]: sale for sale in current(table(data_dir, "sales_history"))}
    rows = records(predictions.unit_value_model(spark, data_dir))
    assert sorted(row["history_id"] for row in rows) == sorted(sales)
    for row in rows:
        has_label = 0 < (row["unit_value"] or 0) < math.inf
        assert row["role"] == (
            "missing" if not has_label else "train" if row["sale_id"] % 5 else "test"
        )
        assert 0 < row["estimate"] < math.inf
    estimates = (row["estimate"] for row in rows)
    assert_depends_only_on(
        UNIT_FEATURES, (sales[row["history_id"]] for row in rows), estimates
    )


def test_unit_estimates_meet_property_type_mean_baseline_on_holdout(
    spark, large_data_dir
):
    property_type_by_id = {
        sale["id"]: sale["property_type"]
        for sale in table(large_data_dir, "sales_history")
    }
    rows = records(predictions.unit_value_model(spark, large_data_dir))
    splits = group_by(
        (row | {"kind": property_type_by_id[row["history_id"]]} for row in rows), "role"
    )
    mean_log_values = {
        key: fmean(math.log(sale["unit_value"]) for sale in group)
        for key, group in group_by(splits["train"], "kind").items()
    }
    baseline_mae = fmean(
        abs(math.log(sale["unit_value"]) - mean_log_values[sale["kind"]])
        for sale in splits["test"]
    )
    assert (
        fmean(
            abs(math.log(sale["unit_value"] / sale["estimate"]))
            for sale in splits["test"]
        )
        <= baseline_mae
    )

"""Tests for the physical plan properties that queries need to scale to 1000x the data."""

import re

import pytest

from wardflow.plans import corpus, features, latency, monitoring, scoring


@pytest.fixture
def executed(spark, data_root, capsys):
    """Return a function that runs a query and returns its final physical plan."""

    def get_final_plan(query):
        df = query(spark, str(data_root / "sf0.001"))
        df.collect()
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return get_final_plan


def get_shuffle_keys(plan: str) -> list[str]:
    keys = re.findall(r"- Exchange hashpartitioning\((.*?), \d+\), ENSURE", plan)
    return [re.sub(r"#\d+L?", "", key) for key in keys]


def test_scoring_aggregates_terms_per_text_before_shuffle(executed):
    plan = executed(scoring.score_corpus)
    assert get_shuffle_keys(plan) == ["row_id, model_id"]
    assert plan.count("ArrowEvalPython") == 1 and "BatchEvalPython" not in plan
    assert "BroadcastHashJoin" in plan and "partial_sum" in plan


@pytest.mark.parametrize("query", [features.ngram_counts, features.tfidf_transform])
def test_terms_are_counted_without_shuffle(executed, query):
    plan = executed(query)
    assert get_shuffle_keys(plan) == [] and plan.count("ArrowEvalPython") == 1


@pytest.mark.parametrize("query", [scoring.candidate_replay, scoring.language_coverage])
def test_text_is_tokenized_once_for_all_models_and_metrics(executed, query):
    assert len(re.findall(r"(?:vectorize|count_terms)\(", executed(query))) == 1


def test_split_plan_has_no_window_sort_or_join(executed):
    plan = executed(corpus.split_manifest)
    assert "Window" not in plan and "Sort" not in plan and "Join" not in plan


def test_audits_shuffle_hashes_instead_of_texts(executed):
    assert "text" not in get_shuffle_keys(executed(corpus.label_conflicts))


@pytest.mark.parametrize("query", [scoring.validate_requests, scoring.request_items])
def test_request_body_is_validated_once(executed, query):
    plan = executed(query)
    assert get_shuffle_keys(plan) == ["call_id"] and plan.count("ArrowEvalPython") == 1


@pytest.mark.parametrize(
    "query",
    [
        latency.active_requests,
        monitoring.scraped_counter_rate,
        monitoring.predicted_mix,
    ],
)
def test_running_aggregates_scan_log_once_and_partition_by_time_block(executed, query):
    plan = executed(query)
    assert plan.count("FileScan") == 1 and plan.count("ReusedExchange") == 1
    assert any(key.endswith("_block") for key in get_shuffle_keys(plan))
    assert "SinglePartition" not in plan


def test_panel_query_prunes_unused_columns(executed):
    (columns,) = re.findall(
        r"FileScan parquet \[(.*?)\]", executed(monitoring.request_rate)
    )
    assert re.sub(r"#\d+L?", "", columns) == "request_id,ts,endpoint,status_code"

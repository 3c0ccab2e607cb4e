"""Test the ML jobs against held-out labels and synthetic cases."""

import hashlib
from collections import Counter, defaultdict
from unittest.mock import patch

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel

from keyloom import jobs
from keyloom.expected import with_common_views
from keyloom.model import LABELS
from keyloom.operators import evidence
from keyloom.operators.evidence import extract_facts, with_pair_features
from keyloom.plans.models import owners, values
from keyloom.sources.inputs import Inputs, Source
from keyloom.sources.models import ModelStore
from keyloom.sources.outputs import Outputs
from keyloom.sources.scratch import create_literal_df
from tests import tables
from tests.support import use_cluster_settings, read_published, sorted_rows, run_sql
from tests.tables import DAY, DAY_START, make_document, key


def read(folder, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


@pytest.fixture(scope="module")
def large_data(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture
def tampered(medium_data, tmp_path) -> Source:
    """Return the medium dataset with each pair's keys swapped and the held-out labels flipped."""
    pairs = read(medium_data, "owner_labels")
    for pair in pairs:
        pair["key_a"], pair["key_b"] = pair["key_b"], pair["key_a"]
        if pair["fold"] == 0:
            pair["same_owner"] = int(not pair["same_owner"])
    tables.write_file(tmp_path / "pairs.parquet", "owner_labels", pairs)
    return Source(medium_data, {"owner_labels": str(tmp_path / "pairs.parquet")})


def test_matcher_meets_held_out_auc_and_can_be_reloaded(spark, large_data, out):
    scores = jobs.same_owner_model(spark, large_data, out).collect()
    pairs = {pair["pair_id"]: pair for pair in read(large_data, "owner_labels")}
    expected = [
        (pair_id, pair["fold"], pair["same_owner"])
        for pair_id, pair in sorted(pairs.items())
    ]
    assert sorted(row[:3] for row in scores) == expected
    pos, neg = (
        np.array(
            [row.score for row in scores if (row.fold, row.same_owner) == (0, label)]
        )
        for label in (1, 0)
    )
    auc = (np.sign(pos[:, None] - neg).mean() + 1) / 2
    store = ModelStore(Outputs(spark, out), owners.MATCHER_MODEL)
    assert auc >= 0.8 and store.report()["auc"] == pytest.approx(auc, abs=0.005)

    top_match = max(scores, key=lambda row: row.score)
    inputs = Inputs(spark, large_data)
    pair = pairs[top_match.pair_id]
    swapped_df = create_literal_df(
        spark, [(pair["key_b"], pair["key_a"])], "key_a string, key_b string"
    )
    features_df = with_pair_features(
        swapped_df, extract_facts(inputs.index(), inputs.cells())
    )
    assert (
        owners.score_pairs(store.load(LogisticRegressionModel), features_df)
        .first()
        .score
        == top_match.score
    )


def test_pair_features_do_not_expand_gateway_paired_with_unknown_keys(
    spark, make_source
):
    shared_docs = [
        make_document(key(line), "qq", f"value{i}")
        for i in range(50)
        for line in (1, 2)
    ]
    inputs = Inputs(spark, make_source(index_store=shared_docs))
    pairs_df = create_literal_df(
        spark, [(key(0), key(1)), (key(1), key(9))], "key_a string, key_b string"
    )
    with patch.object(
        evidence, "many_to_many_join", wraps=evidence.many_to_many_join
    ) as join_spy:
        features_df = with_pair_features(
            pairs_df, extract_facts(inputs.index(), inputs.cells())
        )
    assert sorted_rows(join_spy.call_args.args[0].select("key")) == [
        (key(0),),
        (key(9),),
    ]
    assert sorted_rows(features_df.select("evidence")) == [(0,), (0,)]


def test_scores_ignore_held_out_labels_and_key_order(spark, medium_data, tampered):
    baseline_df, tampered_df = (
        jobs.same_owner_model(spark, source).select("pair_id", "score")
        for source in (medium_data, tampered)
    )
    assert sorted_rows(baseline_df) == sorted_rows(tampered_df)


def test_owner_groups_meet_held_out_precision_and_recall(spark, large_data, out):
    owner_by_key = {
        row.phonenum: row.owner_id
        for row in jobs.learned_owner_groups(spark, large_data, out).collect()
    }
    confusion_matrix = Counter(
        (
            owner_by_key.get(pair["key_a"], "a")
            == owner_by_key.get(pair["key_b"], "b"),
            pair["same_owner"],
        )
        for pair in read(large_data, "owner_labels")
        if pair["fold"] == 0
    )
    precision = confusion_matrix[True, 1] / (
        confusion_matrix[True, 1] + confusion_matrix[True, 0]
    )
    recall = confusion_matrix[True, 1] / (
        confusion_matrix[True, 1] + confusion_matrix[False, 1]
    )
    assert precision >= 0.9 and recall >= 0.5
    report = ModelStore(Outputs(spark, out), owners.GROUPING_MODEL).report()
    assert (report["precision"], report["recall"]) == pytest.approx((precision, recall))


def test_owner_groups_ignore_held_out_labels(spark, medium_data, tampered):
    assert sorted_rows(jobs.learned_owner_groups(spark, medium_data)) == sorted_rows(
        jobs.learned_owner_groups(spark, tampered)
    )


def test_gateways_and_resold_handsets_do_not_merge_owners(spark, make_source):
    same_owner_docs = [
        make_document(key(2 * i + line), "qq", f"own{i}")
        for i in range(150)
        for line in (0, 1)
    ]
    gateway_docs = [make_document(key(999), "qq", f"own{i}") for i in range(150)]
    resold_docs = [
        make_document(key(2 * i + line), "imei", f"sold{i}")
        for i in range(150)
        for line in (1, 2)
    ]
    pairs = [
        {
            "pair_id": i,
            "key_a": key(i),
            "key_b": key(i + (4 if i % 2 else 1)),
            "fold": 1,
            "same_owner": 1 - i % 2,
        }
        for i in range(200)
    ]
    groups_df = jobs.learned_owner_groups(
        spark,
        make_source(
            index_store=same_owner_docs + gateway_docs + resold_docs, owner_labels=pairs
        ),
    )
    singletons = [(key(i), key(i), 1) for i in (300, 999)]
    assert (
        sorted_rows(groups_df)
        == [(key(i), key(i - i % 2), 2) for i in range(300)] + singletons
    )


def test_keys_with_many_values_and_owners_of_many_lines_are_grouped(spark, make_source):
    same_owner_docs = [
        make_document(key(2 * i + line), "idNum", f"card{i}")
        for i in range(100)
        for line in (0, 1)
    ]
    multi_value_docs = [
        make_document(key(500 + line), "idNum", f"old{i}")
        for i in range(101)
        for line in (0, 1)
    ]
    multi_line_docs = [
        make_document(key(600 + line), "idNum", "one card") for line in range(15)
    ]
    pairs = [
        {
            "pair_id": i,
            "key_a": key(i),
            "key_b": key(i + (4 if i % 2 else 1)),
            "fold": 1,
            "same_owner": 1 - i % 2,
        }
        for i in range(190)
    ]
    groups_df = jobs.learned_owner_groups(
        spark,
        make_source(
            index_store=same_owner_docs + multi_value_docs + multi_line_docs,
            owner_labels=pairs,
        ),
    )
    assert sorted_rows(groups_df.drop("phonenum").distinct())[-2:] == [
        (key(500), 2),
        (key(600), 15),
    ]


def test_owner_job_invariants_hold_on_edge_case_data(spark, odd_data):
    with use_cluster_settings(spark):
        scores = jobs.same_owner_model(spark, odd_data).collect()
        groups = jobs.learned_owner_groups(
            spark, odd_data, min_score=0.0, max_size=4
        ).collect()
    assert len(scores) == len(read(odd_data, "owner_labels")) and all(
        0 <= row.score <= 1 for row in scores
    )
    keys = {row["phonenum"] for row in read(odd_data, "index_store")}
    keys |= {row["row_key"] for row in read(odd_data, "cell_store")}
    assert sorted(row.phonenum for row in groups) == sorted(keys)
    members = defaultdict(list)
    for row in groups:
        members[row.owner_id].append(row.phonenum)
    for row in groups:
        assert (row.owner_id, row.group_size) == (
            min(members[row.owner_id]),
            len(members[row.owner_id]),
        )
    assert 1 < max(row.group_size for row in groups) <= 4


def test_value_model_is_accurate_and_classifies_new_values(spark, medium_data, out):
    results = jobs.misfiled_value_model(spark, medium_data, out).collect()
    held_out_correct = [not row.suspect for row in results if row.held_out]
    store = ModelStore(Outputs(spark, out), values.VALUE_MODEL)
    assert (
        store.report()["accuracy"] == pytest.approx(np.mean(held_out_correct))
        and np.mean(held_out_correct) >= 0.95
    )
    unseen_df = create_literal_df(
        spark, [("someone@example.org",), ("wx_someone123",)], "attrivalue string"
    )
    predictions = values.predict_labels(store.load(PipelineModel), unseen_df).collect()
    assert [row.predicted for row in predictions] == ["email", "weixinNick"]


def test_value_model_invariants_hold_on_edge_case_data(spark, odd_data):
    results = jobs.misfiled_value_model(spark, odd_data).collect()
    indexed_values = {
        (row["attriname"], row["attrivalue"]) for row in read(odd_data, "index_store")
    }
    assert sorted(row[:2] for row in results) == sorted(indexed_values)
    predictions = {(row.attrivalue, row.predicted, row.confidence) for row in results}
    assert len(predictions) == len({row.attrivalue for row in results})
    for row in results:
        assert row.held_out == (
            hashlib.md5(row.attrivalue.encode()).hexdigest()[-1] in "012"
        )
        assert (
            row.suspect == (row.predicted != row.attriname) and 0 <= row.confidence <= 1
        )


@pytest.mark.parametrize(
    "labels, predicted",
    [([], None), (["qq"], "qq")],
    ids=["nothing to learn from", "one label"],
)
def test_value_model_handles_empty_or_single_class_training_data(
    spark, make_source, labels, predicted
):
    # The MD5 of "a" ends in 1, so it is held out; "b" hashes to the training set.
    rows = [
        make_document(key(1), "qq", "a"),
        *[make_document(key(1), label, "b") for label in labels],
    ]
    row = (
        jobs.misfiled_value_model(spark, make_source(index_store=rows))
        .filter("held_out")
        .first()
    )
    assert (row.predicted, row.suspect) == (predicted, False)


@pytest.mark.parametrize("data", ["medium_data", "odd_data"])
def test_segments_meet_explained_variance_threshold(spark, request, data, out):
    folder = request.getfixturevalue(data)
    labels_by_key = defaultdict(set)
    for row in read(folder, "index_store"):
        labels_by_key[row["phonenum"]].add(row["attriname"])
    assignments = sorted_rows(jobs.coverage_segments(spark, folder, out))
    assert [row[:2] for row in assignments] == sorted(
        (phonenum, "".join(str(int(label in labels)) for label in LABELS.values()))
        for phonenum, labels in labels_by_key.items()
    )
    assert len({row[1:] for row in assignments}) == len({row[1] for row in assignments})
    points = np.array([list(map(int, row[1])) for row in assignments])
    segments = np.array([row[2] for row in assignments])
    summaries = sorted_rows(read_published(spark, out, "coverage_segments"))
    inertia = 0
    assert [row[0] for row in summaries] == list(range(8))
    for segment, size, centroid in summaries:
        segment_points = points[segments == segment]
        assert size == len(segment_points) and np.allclose(
            centroid, segment_points.mean(axis=0)
        )
        inertia += ((segment_points - centroid) ** 2).sum()
    assert inertia <= 0.6 * ((points - points.mean(axis=0)) ** 2).sum()


def test_injected_anomalies_rank_first(spark, make_source):
    def make_rows(
        key_id: int, count: int, imei=lambda i: "own", time: int | None = DAY_START
    ) -> list[dict]:
        return [
            {"phonenum": key(key_id), "imei": imei(i), "time": time, "day": DAY}
            for i in range(count)
        ]

    normal_rows = [
        row for key_id in range(10, 400) for row in make_rows(key_id, 1 + key_id % 7)
    ]
    anomalies = (
        make_rows(1, 300, imei=str)
        + make_rows(2, 7, time=None)
        + make_rows(3, 200)
        + [{"phonenum": None, "day": DAY}]
    )
    ranked = sorted_rows(
        jobs.unusual_keys(spark, make_source(daily_hardware=normal_rows + anomalies))
    )
    assert [row[0] for row in ranked] == list(range(1, 394))
    assert [(row[1], row[3][0]) for row in ranked[:3]] == [
        (key(1), "many_handsets"),
        (key(2), "untimed_rows"),
        (key(3), "daily_hardware_rows"),
    ]


def test_each_valid_key_is_ranked_once_on_edge_case_data(spark, odd_data):
    with use_cluster_settings(spark):
        ranks, keys, scores, _ = zip(*sorted_rows(jobs.unusual_keys(spark, odd_data)))
    valid_keys = run_sql(
        odd_data, with_common_views("SELECT DISTINCT row_key FROM sightings")
    )["row_key"].to_pylist()
    assert sorted(keys) == sorted(valid_keys)
    assert list(ranks) == list(range(1, len(keys) + 1)) and list(scores) == sorted(
        scores, reverse=True
    )
    assert keys[0] == key(1)

from collections import Counter
from pathlib import Path

import pytest

from keyloom import jobs
from keyloom.plans.upkeep import erasure
from keyloom.sources.outputs import Outputs
from tests.support import (
    to_multiset,
    overlay_outputs,
    read_published,
    sorted_rows,
    stop_before_publishing,
)
from tests.tables import DAY, DAY_START, bare, make_cell, make_document, key


@pytest.mark.parametrize(
    "job, store",
    [(jobs.index_retention, "index_store"), (jobs.cell_store_compaction, "cell_store")],
)
def test_expiry_is_idempotent_and_leaves_input_unchanged(
    spark, odd_data, out, job, store
):
    original_bytes = Path(odd_data, f"{store}.parquet").read_bytes()
    first_run_rows = to_multiset(job(spark, odd_data, out))
    assert to_multiset(read_published(spark, out, store)) == Counter(
        row[:5] for row in first_run_rows.elements()
    )
    assert (
        to_multiset(job(spark, overlay_outputs(odd_data, out, store), out))
        == first_run_rows
    )
    assert Path(odd_data, f"{store}.parquet").read_bytes() == original_bytes


def test_value_id_migration_resolves_id_collisions(spark, small_data, out):
    assert jobs.index_id_collisions(spark, small_data).count() > 0
    jobs.index_value_id_migration(spark, small_data, out)
    assert jobs.index_id_collisions(spark, out).isEmpty()


def test_row_key_repair_rekeys_only_affected_subscribers(spark, make_source, out):
    unaffected_cells = [
        make_cell(key(2), "s_vid", "qq", "a"),
        make_cell(key(2), "s_vid", "qq", "b", 2),
        make_cell("7", "s_vid", "qq", "c"),
    ]
    source = make_source(
        cell_store=[
            make_cell(key(1), "s_vid", "qq", "old", 1),
            make_cell(bare(1), "s_vid", "qq", "new", 2),
            make_cell(f"9999_{bare(1)}", "s_vid", "phonenum", "wrong", 3),
            *unaffected_cells,
        ]
    )
    jobs.row_key_repair(spark, source, out)
    repaired_rows = [
        (key(1), "s_vid", "phonenum", key(1), 3),
        (key(1), "s_vid", "qq", "new", 2),
    ]
    rewritten_df = read_published(spark, out, "cell_store")
    assert sorted_rows(rewritten_df) == repaired_rows + [
        tuple(cell.values()) for cell in unaffected_cells
    ]
    assert jobs.row_key_repair(spark, out).isEmpty()


def test_in_place_gap_repair_writes_only_missing_documents(spark, small_data, out):
    added_rows = to_multiset(jobs.index_gap_repair(spark, small_data, out))
    folders = Outputs(spark, out).index().folders()
    assert jobs.index_gap_repair(
        spark, overlay_outputs(small_data, out, "index_store"), out
    ).isEmpty()
    assert Outputs(spark, out).index().folders()[:-1] == folders
    existing_rows = to_multiset(spark.read.parquet(f"{small_data}/index_store.parquet"))
    assert (
        to_multiset(read_published(spark, out, "index_store"))
        == existing_rows + added_rows
    )


def test_rollback_preserves_earlier_versions_and_records_reverted_cells(
    spark, make_source, out
):
    versions = [
        ("qq", "first", 1),
        ("qq", "good", DAY_START - 1),
        ("qq", "bad", DAY_START),
        ("wx", "bad", DAY_START),
    ]
    source = make_source(
        cell_store=[make_cell(key(1), "s_vid", *version) for version in versions]
    )
    jobs.profile_rollback(spark, source, out, DAY, days_back=0)
    assert jobs.profile_rollback(spark, out, out, DAY, days_back=0).isEmpty()
    assert [
        row[2:] for row in sorted_rows(read_published(spark, out, "cell_store"))
    ] == versions[:2]
    rolled_back_rows = sorted_rows(read_published(spark, out, "rolled_back_cells"))
    assert [row[2:] for row in rolled_back_rows] == [
        ("qq", "bad", "good"),
        ("wx", "bad", None),
    ]


@pytest.fixture
def erasable(make_source):
    return make_source(
        index_store=[
            make_document(phonenum, "qq", "a")
            for phonenum in (key(1), key(1), bare(1), key(2), key(2))
        ],
        cell_store=[
            make_cell(row_key, "s_vid", "qq", "a")
            for row_key in (f"9_{bare(1)} ", key(2))
        ],
        store_requests=[
            {"term_id": term_id, "request_id": 1, "kind": kind, "term": term}
            for term_id, (kind, term) in enumerate(
                [("erase", key(1)), ("erase", bare(1)), ("key", key(2))]
            )
        ],
    )


def assert_erased(spark, out):
    assert sorted_rows(
        read_published(spark, out, "index_store").select("phonenum")
    ) == [(key(2),), (key(2),)]
    assert sorted_rows(read_published(spark, out, "cell_store")) == [
        (key(2), "s_vid", "qq", "a", 1)
    ]


def test_erasure_removes_all_key_variants_and_preserves_other_keys(
    spark, erasable, out
):
    assert sorted_rows(jobs.key_erasure(spark, erasable, out)) == [(bare(1), 2, 3, 1)]
    assert_erased(spark, out)


def test_daily_rerun_after_erasure_does_not_restore_or_duplicate_rows(
    spark, erasable, make_source, out
):
    feed_source = make_source(
        daily_vid=[
            {"phonenum": key(number), "qq": "a", "day": DAY} for number in (1, 2)
        ]
    )
    jobs.daily_index_load(spark, feed_source, out)
    jobs.key_erasure(spark, overlay_outputs(erasable, out, "index_store"), out)
    jobs.daily_index_load(spark, feed_source, out)
    assert sorted_rows(
        read_published(spark, out, "index_store").select("phonenum")
    ) == [(key(2),)]


def test_restart_completes_partial_erasure_and_preserves_receipt(spark, erasable, out):
    with stop_before_publishing("cell_store"):
        jobs.key_erasure(spark, erasable, out)
    jobs.key_erasure(spark, overlay_outputs(erasable, out, "index_store"), out)
    assert_erased(spark, out)
    assert (bare(1), 2, 3, 1) in sorted_rows(
        read_published(spark, out, "erasure_receipts")
    )


def test_incomplete_erasure_is_not_published(spark, erasable, out, monkeypatch):
    def make_joiner_without_anti_join(_, numbers, on):
        return lambda df, how: df if how == "left_anti" else df.join(numbers, on, how)

    monkeypatch.setattr(erasure, "lookup_joiner", make_joiner_without_anti_join)
    with pytest.raises(erasure.IncompleteErasureError):
        jobs.key_erasure(spark, erasable, out)
    assert not list(Path(out).glob("*/_versions"))

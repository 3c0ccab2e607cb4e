"""Tests for merging observations into timestamped cell versions. All keys and values are synthetic."""

import pytest
from pyspark.sql import functions as F

from keyloom import jobs
from keyloom.model import ACCOUNT_FIELDS, DAILY_VID
from keyloom.operators.versions import FamilyUpdate, merge_versions
from keyloom.sources.scratch import create_literal_df
from tests.support import use_cluster_settings, read_published, sorted_rows
from tests.tables import DAY, key


def shuffle_rows_by_stage(spark) -> dict[int, int]:
    """Return the shuffle write record count for each retained stage in the "versions" job group."""
    jvm_context = spark.sparkContext._jsc.sc()
    jvm_context.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup("versions")
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    retained_stage_ids = filter(tracker.getStageInfo, stage_ids)
    return {
        stage_id: jvm_context.statusStore()
        .lastStageAttempt(stage_id)
        .shuffleWriteRecords()
        for stage_id in retained_stage_ids
    }


@pytest.mark.parametrize(
    "job, arguments, fields",
    [
        (jobs.versioned_profile_load, {}, 8),
        (jobs.versioned_cell_merge, {"feed": DAILY_VID}, len(ACCOUNT_FIELDS)),
    ],
)
def test_observations_are_shuffled_once_per_row_not_per_field(
    spark, make_source, out, job, arguments, fields
):
    source = make_source(
        daily_vid=[
            {
                "phonenum": key(i % 5),
                "time": i,
                "day": DAY,
                **dict.fromkeys(ACCOUNT_FIELDS, str(i)),
            }
            for i in range(1, 201)
        ]
    )
    baseline_counts = shuffle_rows_by_stage(spark)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "versions")
    try:
        with use_cluster_settings(spark):
            versions = job(spark, source, out, **arguments).collect()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(versions) == 200 * fields
    assert all(row.is_current == (row.ts > 195) for row in versions)
    assert (
        200
        <= sum(
            count
            for stage_id, count in shuffle_rows_by_stage(spark).items()
            if stage_id not in baseline_counts
        )
        <= 220
    )
    assert read_published(spark, out, "cell_store").columns == [
        "row_key",
        "family",
        "qualifier",
        "value",
        "ts",
    ]


def test_merges_versions_and_flags_current_version_per_cell(spark):
    stored_df = create_literal_df(
        spark,
        [
            ("k", "f", "a", "z", 5, None),
            ("k", "f", "b", "kept", 5, False),
            ("k", "f", "a", "z", 3, True),
            ("k", "f", "retired", "1 x", 1, False),
            ("k", "f", "retired", None, 2, False),
            ("k", "g", "a", " ", 4, False),
            ("k", "f", None, "no field", 5, False),
            (None, "f", "a", "no key", 5, False),
            ("k", "f", "a", "", None, False),
        ],
        "row_key string, family string, qualifier string, value string, ts long, _fed boolean",
    )
    observations_df = create_literal_df(
        spark,
        [
            ("k", 5, "", None),
            ("k", 3, "y", "é"),
            ("k", 3, None, "z"),
            ("k", 7, "new", None),
            ("k", 9, None, None),
        ],
        "row_key string, ts long, a string, b string",
    )
    assert sorted_rows(
        merge_versions(
            stored_df,
            {"f": FamilyUpdate(observations_df, {"a": F.col("a"), "b": F.col("b")})},
        )
    ) == [
        (None, "f", "a", "no key", 5, False, False),
        ("k", "f", None, "no field", 5, False, False),
        ("k", "f", "a", "", None, False, False),
        ("k", "f", "a", "", 5, True, False),
        ("k", "f", "a", "new", 7, True, True),
        ("k", "f", "a", "z", 3, True, False),
        ("k", "f", "b", "kept", 5, False, True),
        ("k", "f", "b", "é", 3, True, False),
        ("k", "f", "retired", None, 2, False, True),
        ("k", "f", "retired", "1 x", 1, False, False),
        ("k", "g", "a", " ", 4, False, True),
    ]

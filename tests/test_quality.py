"""Test data quality reports on synthetic rows with injected errors."""

from keyloom import jobs
from tests.support import sorted_rows
from tests.tables import DAY, DAY_START, bare, make_cell, key


def test_malformed_keys_get_correction_only_if_number_is_recoverable(
    spark, make_source
):
    raw_keys = [
        key(1),
        f" {key(1)}",
        bare(1),
        f"+{bare(2)}",
        f"+{bare(2)}",
        f"0{bare(3)}",
        "unknown",
        None,
    ]
    source = make_source(
        daily_vid=[{"phonenum": phonenum, "day": DAY} for phonenum in raw_keys],
        cell_store=[make_cell(key(1), "s_vid", "qq", "a")],
    )
    assert sorted_rows(jobs.daily_key_corrections(spark, source)) == [
        (f"+{bare(2)}", key(2), 2, False, False),
        (bare(1), key(1), 1, True, True),
    ]


def test_resend_delay_is_days_between_first_and_last_duplicate(spark, make_source):
    duplicates = [
        (key(1), "20180530"),
        (f"{key(1)} ", "20180530"),
        (key(1), "20180602"),
    ]
    rows = [
        {"phonenum": raw_key, "qq": "a", "time": time, "day": day}
        for raw_key, day in duplicates
        for time in (5, None)
    ]
    assert sorted_rows(jobs.resend_delays(spark, make_source(daily_vid=rows))) == [
        ("daily_vid", 3, 1, 2)
    ]


def test_collector_is_flagged_only_if_error_rate_far_exceeds_peers(spark, make_source):
    rows = [
        {
            "phonenum": key(i),
            "collector": name,
            "time": DAY_START * (1000 if i < error_count else 1),
            "day": DAY,
        }
        for name, error_count in [("good", 2), ("fair", 6), ("wrong clock", 40)]
        for i in range(100)
    ]
    health_df = jobs.collector_health(spark, make_source(daily_hardware=rows))
    assert sorted_rows(health_df.filter("is_suspect")) == [
        (DAY, "wrong clock", 100, 40, 0.4, 0.04, True)
    ]


def test_drift_is_reported_only_for_truncated_column(spark, make_source):
    rows = [
        {
            "phonenum": key(i),
            "imei": "1" * (14 if day == DAY and i < 6 else 15),
            "day": day,
        }
        for day in ("20180526", "20180527", DAY)
        for i in range(8)
    ]
    drift_df = jobs.feed_drift(spark, make_source(daily_hardware=rows))
    assert sorted_rows(drift_df.filter("drift > 0")) == [
        ("daily_hardware", "imei", DAY, 8, 0.75, "14 digits")
    ]

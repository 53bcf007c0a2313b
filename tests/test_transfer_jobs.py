import math
import statistics
from bisect import bisect_left, bisect_right
from datetime import UTC, datetime, timedelta

import pytest

from pagemill.plans import transfers as jobs
from pagemill.plans import transfers_sql
from tests.plain import indexes
from tests.plain.transfers import attempts
from tests.support import (
    assert_matches_sql,
    assert_percentiles,
    assert_rows,
    group_by,
    select_fields,
    records,
)

TRAIN_CUTOFF = datetime(2024, 2, 15, tzinfo=UTC)


def area_under_roc_curve(rows):
    negative_scores = sorted(row.p_fail for row in rows if not row.failed)
    positive_scores = [row.p_fail for row in rows if row.failed]
    u_statistic = (
        sum(
            bisect_left(negative_scores, p) + bisect_right(negative_scores, p)
            for p in positive_scores
        )
        / 2
    )
    return u_statistic / (len(positive_scores) * len(negative_scores))


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.download_outcomes, transfers_sql.OUTCOMES),
        (jobs.failure_causes, transfers_sql.FAILURE_CAUSES),
        (jobs.run_report, transfers_sql.RUN_SUMMARIES),
        (jobs.mirror_daily_health, transfers_sql.DAILY_HEALTH),
        (jobs.peak_connections, transfers_sql.DAILY_PEAKS),
        (jobs.mirror_outages, transfers_sql.OUTAGES),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_job_matches_sql(spark, data_dir, job, sql):
    assert_matches_sql(job(spark, data_dir), sql, data_dir)


def test_wrong_size_downloads(spark, data_dir):
    links_by_archive = group_by(
        indexes.links(data_dir), lambda link: (link.base_url, link.archive)
    )
    expected = []
    for row in attempts(data_dir):
        links = links_by_archive.get((row.base_url, row.archive), [])
        links = [link for link in links if link.fetched_at <= row.started_at]
        sizes = (links[-1].size_bytes if links else None), row.n_bytes
        if row.accepted and None not in sizes and sizes[0] != sizes[1]:
            mismatch_type = "short" if sizes[1] < sizes[0] else "long"
            expected.append(
                (
                    row.transfer_id,
                    row.archive,
                    links[-1].listing_id,
                    *sizes,
                    mismatch_type,
                )
            )
    assert_rows(jobs.wrong_size_downloads(spark, data_dir), expected)


def test_approx_transfer_time_quantiles(spark, data_dir):
    def get_mirror_and_week(row):
        return row.mirror, row.started_at.date() - timedelta(
            days=row.started_at.weekday()
        )

    valid_attempts = [
        row for row in attempts(data_dir) if row.accepted and row.duration_ms > 0
    ]
    groups = group_by(valid_attempts, get_mirror_and_week)
    durations = {key: [row.duration_ms for row in rows] for key, rows in groups.items()}
    result_df = jobs.approx_transfer_time_quantiles(spark, data_dir)
    assert_percentiles(result_df, durations, [50, 95, 99])


def test_time_model_halves_error_of_median_baseline(spark, data_dir):
    valid_attempts = [
        row for row in attempts(data_dir) if row.accepted and row.duration_ms > 0
    ]
    valid_attempts = [row for row in valid_attempts if (row.n_bytes or 0) > 0]
    train_durations = [
        row.duration_ms for row in valid_attempts if row.started_at < TRAIN_CUTOFF
    ]
    held_out_rows = [row for row in valid_attempts if row.started_at >= TRAIN_CUTOFF]
    predictions = records(jobs.transfer_time_model(spark, data_dir))

    expected = sorted(select_fields(held_out_rows, "transfer_id duration_ms"))
    assert sorted(select_fields(predictions, "transfer_id actual_ms")) == expected
    assert all(0 < row.predicted_ms < math.inf for row in predictions)
    if len(train_durations) >= 500:
        median = statistics.median(train_durations)
        model_error = sum(
            abs(math.log(row.predicted_ms / row.actual_ms)) for row in predictions
        )
        assert (
            model_error
            <= sum(abs(math.log(median / row.actual_ms)) for row in predictions) / 2
        )


def test_failure_model_meets_auc_threshold_on_training_set(spark, data_dir):
    predictions = records(jobs.transfer_failure_model(spark, data_dir))
    expected = [
        (row.transfer_id, row.started_at >= TRAIN_CUTOFF, not row.accepted)
        for row in attempts(data_dir)
    ]
    assert sorted(select_fields(predictions, "transfer_id held_out failed")) == sorted(
        expected
    )
    assert all(0 <= row.p_fail <= 1 for row in predictions)
    train_rows = [row for row in predictions if not row.held_out]
    if len(train_rows) >= 1_000:
        assert area_under_roc_curve(train_rows) >= 0.65


def test_failure_model_meets_auc_threshold_on_held_out_set(spark, large_dir):
    predictions = records(jobs.transfer_failure_model(spark, large_dir))
    assert area_under_roc_curve([row for row in predictions if row.held_out]) >= 0.65

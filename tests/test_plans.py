"""Plan shape: pruning, pushdown, JVM-only feature reduction and no single-partition gathering."""

from __future__ import annotations

import re

import pytest

from sensorframe.plans import features, room, sessions


def executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_session_features_read_only_needed_columns_without_python(spark, sf001):
    plan = executed(features.session_features_job(spark, sf001))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert schemas == ["struct<session_index:bigint,step:int,temperature:double,light:double,sound:double,"
                       "humidity:double>"], schemas
    assert "Python" not in plan


def test_plausible_range_filter_reaches_the_scan(spark, sf001):
    plan = executed(room.plausible_range_filter_job(spark, sf001))
    pushed = re.findall(r"PushedFilters: \[([^\]]*)", plan)
    assert pushed and "IsNotNull(Light)" in pushed[0] and "GreaterThan(Temperature,10.0)" in pushed[0], pushed


@pytest.mark.parametrize("job", [room.lag_autocorr_job, room.light_event_rate_job, room.acf_job,
                                 room.night_hours_filter_job, room.quantile_trim_job,
                                 features.threshold_episodes_job, features.series_head_job,
                                 ])
def test_row_level_jobs_never_gather_into_one_partition(spark, sf001, job):
    assert "SinglePartition" not in executed(job(spark, sf001))


def test_correlation_matrix_plan_stays_small(spark, sf001):
    # One entry per column pair is aggregated by pair, so the plan does not
    # grow with the number of pairs.
    df = sessions.correlation_matrix_job(spark, sf001)
    assert len(df._jdf.queryExecution().optimizedPlan().toString()) < 20_000

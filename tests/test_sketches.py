"""Tests that sketch estimates are within their stated error bounds of the exact values."""

from collections import defaultdict

import pytest

from hangarcast.domain import FEATURES
from hangarcast.operators.sketches import SORT_FALLBACK_SETTING
from hangarcast.plans.distributions import approx_feature_bins
from hangarcast.plans.matrix import USABLE_ROWS_SQL
from hangarcast.plans.sensors import (
    TYPED_READINGS_SQL,
    approx_active_fleet,
    approx_sensor_quantiles,
)
from tests.compare import fetch_sql_rows


@pytest.fixture(params=["medium_lake", "awkward_lake", "empty_lake"])
def lake(request):
    return request.getfixturevalue(request.param)


def assert_near_quantile(estimate, values, quantile, rank_error):
    assert estimate in values
    assert (
        sum(value < estimate for value in values)
        <= (quantile + rank_error) * len(values) + 1
    )
    assert (
        sum(value <= estimate for value in values)
        >= (quantile - rank_error) * len(values) - 1
    )


def test_feature_bins_are_within_error_bounds(lake):
    rows = fetch_sql_rows(
        lake.folder, f"SELECT fh, fc, dm, sensoravg FROM ({USABLE_ROWS_SQL})"
    )
    values_by_feature = dict(zip(FEATURES, zip(*rows)))
    cuts = sorted(approx_feature_bins(lake.spark, lake.folder).collect())
    assert [cut[:2] for cut in cuts] == [
        (name, k) for name in sorted(values_by_feature) for k in range(1, 32)
    ]
    assert cuts == sorted(cuts, key=lambda cut: (cut.feature, cut.cut_value))
    for cut in cuts:
        assert cut.n_rows == len(rows)
        assert_near_quantile(
            cut.cut_value, values_by_feature[cut.feature], cut.cut_no / 32, 0.005
        )


def test_sensor_quantiles_preserve_session_config(awkward_lake, configure):
    configure(SORT_FALLBACK_SETTING, "7")
    approx_sensor_quantiles(awkward_lake.spark, awkward_lake.folder)
    assert awkward_lake.spark.conf.get(SORT_FALLBACK_SETTING) == "7"


def test_sensor_quantiles_are_within_error_bounds(lake):
    query = f"SELECT aircraftid, list(reading) FROM ({TYPED_READINGS_SQL}) WHERE reading NOT NULL"
    values_by_aircraft = dict(fetch_sql_rows(lake.folder, f"{query} GROUP BY 1"))
    quantile_rows = approx_sensor_quantiles(lake.spark, lake.folder).collect()
    assert sorted(row.aircraftid for row in quantile_rows) == sorted(values_by_aircraft)
    for aircraft, n_values, *estimates in quantile_rows:
        assert n_values == len(values_by_aircraft[aircraft])
        assert estimates == sorted(estimates)
        for estimate, quantile in zip(estimates, (0.05, 0.5, 0.95)):
            assert_near_quantile(estimate, values_by_aircraft[aircraft], quantile, 0.01)


def test_active_fleet_counts_are_within_error_bounds(lake):
    query = f"SELECT reading_time::DATE, file_name FROM ({TYPED_READINGS_SQL})"
    files_by_day = defaultdict(list)
    for day, name in fetch_sql_rows(
        lake.folder, f"{query} WHERE reading_time NOT NULL"
    ):
        files_by_day[day].append(name)
    estimates = approx_active_fleet(lake.spark, lake.folder).collect()
    assert sorted(row.reading_day for row in estimates) == sorted(files_by_day)
    for day, n_lines, *approx_counts in estimates:
        week_files = [
            name
            for other_day in files_by_day
            if 0 <= (day - other_day).days <= 6
            for name in files_by_day[other_day]
        ]
        exact_sets = [
            set(files_by_day[day]),
            {name[20:26] for name in files_by_day[day]},
            {n[20:26] for n in week_files},
        ]
        assert n_lines == len(files_by_day[day])
        assert approx_counts == [
            pytest.approx(len(values), rel=0.05, abs=2) for values in exact_sets
        ]

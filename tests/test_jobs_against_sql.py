"""Compare each SQL-expressible job with its SQL spec on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from spokewise.jobs import all_jobs
from spokewise.sql_specs import load_sql_spec
from tests.support import assert_same_table, query_duckdb

JOBS = all_jobs()

# Alternative implementations, mapped to the job whose output they must match.
EQUIVALENT_JOBS = {
    "named_count_report": "count_report_lines",
    "published_report": "distance_report_lines",
    "ride_count_report": "count_report_lines",
    "scan_query": "scan_rides",
    "stream_pair_distances": "pair_totals",
}

# Jobs tested separately, against brute-force implementations or accuracy thresholds.
JOBS_WITHOUT_SQL = {
    "approx_distinct_usage",
    "approx_trip_distances",
    "corridor_loads",
    "cycle_lane_gaps",
    "destination_model",
    "rebalancing_plan",
    "ride_duration_model",
    "short_hop_routes",
    "station_communities",
    "station_demand_forecast",
    "station_usage_clusters",
    "street_distances",
}

# The total absolute error across ranks is about 1e-9, and a single rank is about 1e-3.
TOLERANCES = {"station_rank": 1e-6}


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Yield futures for the selected jobs, run concurrently since small jobs are mostly idle."""
    selected_tests = (
        item for item in request.session.items if item.module is request.module
    )
    job_names = dict.fromkeys(item.callspec.params["name"] for item in selected_tests)

    def run_job(name):
        return JOBS[name](spark, data_dir).toArrow()

    pool = ThreadPoolExecutor(max_workers=6)
    yield {name: pool.submit(run_job, name) for name in job_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [name for name in JOBS if name not in JOBS_WITHOUT_SQL]
)
def test_job_matches_sql_spec(results, data_dir, name):
    expected = query_duckdb(data_dir, load_sql_spec(EQUIVALENT_JOBS.get(name, name)))
    assert_same_table(results[name].result(), expected, TOLERANCES.get(name, 1e-9))

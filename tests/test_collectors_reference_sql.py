"""Collector-sketch jobs against their reference SQL."""

import pytest

from tests.helpers import assert_same, duck, duck_rows, sf_dir, spark_rows
from trisketch.plans import collectors
from trisketch.plans.reference_sql import reference_sql

JOBS = ["sketch_error_by_interval", "merge_sketches", "merged_sketch_f2", "collector_f2_by_interval", "collector_sketch_audit", "collector_similarity", "complete_collector_sketches"]


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01"])
def test_collector_job_matches_sql(spark, name, sf):
    data = sf_dir(sf)
    df = getattr(collectors, name)(spark, data)
    expected = duck_rows(duck(data), reference_sql(name), df.columns)
    assert_same(spark_rows(df), expected)

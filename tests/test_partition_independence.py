"""Results do not depend on the number of shuffle partitions."""

import pytest

from aerowx import jobs
from tests.compare import data_dir, rows_of

JOBS = ["bronze_observations", "forecast_actuals", "airport_risk", "low_visibility_events", "hourly_risk"]


@pytest.mark.parametrize("name", JOBS)
def test_same_result_with_other_partition_counts(spark, name):
    root = data_dir("odd")
    results = []
    for partitions in ("1", "13"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        try:
            results.append(sorted(rows_of(getattr(jobs, name)(spark, root).toPandas()), key=repr))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]

"""End-to-end tests comparing each job with its reference SQL on sample, adversarial and empty tables."""

import pytest

from calima.jobs import load_cross_check_sql, sample_jobs
from tests.building import write_tables
from tests.comparing import assert_matches_sql
from tests.hostile import generate_adversarial_tables

JOBS = sample_jobs()


@pytest.fixture(scope="module")
def data_dirs(spark, sample_data, tmp_path_factory) -> dict[str, str]:
    return {
        "sample": str(sample_data / "sf0.01"),
        "hostile": write_tables(
            spark, tmp_path_factory.mktemp("hostile"), generate_adversarial_tables()
        ),
        "empty": write_tables(spark, tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.mark.parametrize(
    "name",
    [
        "city_summary",
        "exceedance_clusters",
        "dust_travel_lags",
        "identical_series_cities",
    ],
)
def test_result_is_recoverable_after_losing_shuffle_output_and_cached_blocks(
    spark, data_dirs, name
):
    result = JOBS[name](spark, data_dirs["hostile"])
    result.collect()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    assert_matches_sql(result, load_cross_check_sql(JOBS[name]), data_dirs["hostile"])

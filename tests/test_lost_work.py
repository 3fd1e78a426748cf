"""Jobs must produce the same results when shuffle output is lost and stages are recomputed."""

from concurrent.futures import ThreadPoolExecutor, wait

import pytest

from caremart.queries.catalog import QUERIES
from tests.compare import assert_matches_sql
from tests.test_queries import get_reference_sql

NUM_FAILURES = 3


@pytest.mark.parametrize("name", ["intake_appointments"])
def test_keys_counts_and_salted_joins_tolerate_shuffle_loss(
    spark, awkward, no_broadcast, name
):
    sc = spark.sparkContext
    spark_env = sc._jsc.sc().env()
    tracker = sc.statusTracker()

    def compare() -> None:
        sc.setJobGroup(name, "losing shuffle output")
        assert_matches_sql(
            QUERIES[name](spark, awkward), get_reference_sql(name), awkward
        )

    def count_executed_stages(job) -> int:
        stages = filter(None, map(tracker.getStageInfo, job.stageIds))
        return sum(stage.numCompletedTasks > 0 for stage in stages)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(compare)
        while wait([future], timeout=0.05).not_done:
            # Unregister shuffle map outputs between jobs to simulate executor loss.
            if not tracker.getActiveJobsIds():
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )
        future.result()

    # AQE runs one stage per job unless it has to recompute lost stages.
    jobs = filter(None, map(tracker.getJobInfo, tracker.getJobIdsForGroup(name)))
    assert sum(count_executed_stages(job) > 1 for job in jobs) >= NUM_FAILURES

"""Test that every streaming plan gives the same result when its input is split into three out-of-order batches."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from barhouse.plans import inputs, streams
from tests.support.compare import assert_same_rows, records

PLANS = {
    name: plan
    for name, plan in inspect.getmembers(streams, inspect.isfunction)
    if plan.__module__ == streams.__name__ and not name.startswith("_")
}


@pytest.fixture(scope="module")
def results(spark, data_dir) -> dict[int, dict[str, list[dict]]]:
    """Run each plan on hash-partitioned input batches and return its rows, keyed by batch count and plan name."""

    def run_plan(plan) -> list[dict]:
        return records(plan(SparkSession.builder.getOrCreate(), data_dir))

    def split_by_hash(df, arrival):
        return [
            df.filter(f"pmod(xxhash64({df.columns[0]}), {num_batches}) = {n}")
            for n in range(num_batches)
        ]

    results_by_batch_count = {}
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(len(PLANS)) as pool:
        patch.setattr(inputs, "in_two_loads", split_by_hash)
        for num_batches in (1, 3):
            results_by_batch_count[num_batches] = dict(
                zip(PLANS, pool.map(run_plan, PLANS.values()))
            )
    return results_by_batch_count


@pytest.mark.parametrize("name", PLANS)
def test_out_of_order_batches_match_single_batch(results, name):
    assert_same_rows(results[3][name], results[1][name])

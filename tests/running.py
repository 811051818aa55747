"""Run parametrised test cases concurrently, since small Spark jobs spend most of their time waiting."""

from collections.abc import Callable, Hashable
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

MAX_WORKERS = 6


def run_cases_concurrently(
    request: pytest.FixtureRequest,
    spark: SparkSession,
    param_name: str,
    run_case: Callable[[SparkSession, Hashable], DataFrame],
) -> dict[Hashable, Future[pa.Table]]:
    """Run each case that uses the calling fixture in its own SparkSession. Exceptions are stored in the futures."""
    selected_items = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    cases = [item.callspec.params[param_name] for item in reversed(selected_items)]
    with ThreadPoolExecutor(MAX_WORKERS) as pool:
        return {
            case: pool.submit(
                lambda case: run_case(spark.newSession(), case).toArrow(), case
            )
            for case in cases
        }

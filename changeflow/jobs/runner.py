"""Run per-table jobs in parallel, so that a slow or failing table does not block the others."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Mapping
from functools import partial
from typing import Any

from pyspark.sql import SparkSession

from changeflow.session import run_in_parallel

log = logging.getLogger(__name__)


class TablesFailed(RuntimeError):
    """Raised after all table jobs have finished if any failed. `results` holds the results of the successful jobs."""

    def __init__(self, errors: Mapping[str, Exception], results: Mapping[str, Any]):
        super().__init__(
            "; ".join(f"{name}: {error}" for name, error in errors.items())
        )
        self.errors, self.results = errors, results


def run_tables(
    spark: SparkSession,
    jobs: Mapping[str, Callable[[], Any]],
    max_retries: int = 1,
    retry_delay_seconds: float = 0,
) -> dict[str, Any]:
    """Run each table's job, retrying up to `max_retries` times on failure. Return the results by table name."""
    results, errors = {}, {}

    def run_with_retries(name: str) -> None:
        for attempt in range(max_retries + 1):
            time.sleep(retry_delay_seconds if attempt else 0)
            try:
                results[name] = jobs[name]()
            except Exception as error:
                log.warning(
                    "attempt %d of %d failed for %s",
                    attempt + 1,
                    max_retries + 1,
                    name,
                    exc_info=True,
                )
                errors[name] = error
            else:
                errors.pop(name, None)
                return

    run_in_parallel(spark, *(partial(run_with_retries, name) for name in jobs))
    if errors:
        raise TablesFailed(errors, results) from next(iter(errors.values()))
    return {name: results[name] for name in jobs}

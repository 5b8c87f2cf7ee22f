"""Every (spark, tables_dir) job by name, for the command line."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from encore.plans import charts, insights, landing, recaps, storage, streams

Job = Callable[..., DataFrame]


def all_jobs() -> dict[str, Job]:
    jobs: dict[str, Job] = {}
    for module in (charts, insights, landing, recaps, storage, streams):
        for name, value in vars(module).items():
            if callable(value) and getattr(value, "__module__", None) == module.__name__ and not name.startswith("_"):
                params = list(getattr(value, "__code__").co_varnames[:2])
                if params == ["spark", "tables_dir"]:
                    jobs[name] = value
    return dict(sorted(jobs.items()))


def run_job(spark: SparkSession, name: str, tables_dir: str, **params) -> DataFrame:
    return all_jobs()[name](spark, tables_dir, **params)

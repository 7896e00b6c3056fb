"""Named queries: functions of ``(spark, data_dir)`` that pass the tables of a data folder to an operator or job.

Queries that write tables take an ``output`` folder, where they can be rerun or resumed, and default to scratch space.
If a result can be expressed in SQL, a DuckDB reference query follows the function, and the tests compare the two.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tasteflow.plans import (
    estimates,
    files,
    history,
    links,
    models,
    quality,
    respondents,
    serving,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]


def named_queries() -> dict[str, Query]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: member
        for module in (
            files,
            history,
            respondents,
            serving,
            quality,
            models,
            links,
            estimates,
            streams,
        )
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }

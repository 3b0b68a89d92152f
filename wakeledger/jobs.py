"""Registry of jobs by name, used by the CLI and schedulers."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from wakeledger.plans import (
    audits,
    background,
    deliveries,
    documentation,
    estimation,
    exports,
    ingest,
    inventory,
    labels,
    library,
    maintenance,
    mapping,
    networks,
    packaging,
    planning,
    publishing,
    release,
    repairs,
    reports,
    simulation,
    what_if,
)
from wakeledger.streaming import library as library_streams
from wakeledger.streaming import runs as run_streams

_JOB_MODULES = (
    publishing,
    ingest,
    deliveries,
    inventory,
    documentation,
    release,
    packaging,
    background,
    exports,
    maintenance,
    audits,
    what_if,
    simulation,
    reports,
    planning,
    library,
    repairs,
    networks,
    estimation,
    mapping,
    labels,
    run_streams,
    library_streams,
)

# A job is any function defined in these modules whose first parameters are `spark` and `source`.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _JOB_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and list(inspect.signature(member).parameters)[:2] == ["spark", "source"]
}

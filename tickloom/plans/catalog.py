"""Registry of built-in jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tickloom.plans import (
    features,
    ingest,
    model,
    recording,
    research,
    streaming,
    trading,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (ingest, features, research, model, trading, streaming, recording)
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}

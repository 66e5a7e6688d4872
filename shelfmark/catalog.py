"""Registry of jobs that can be run by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from shelfmark.bronze import queries as bronze
from shelfmark.features import queries as features
from shelfmark.ingest import queries as ingest
from shelfmark.models import queries as models
from shelfmark.monitoring import queries as monitoring
from shelfmark.plans import refresh, star_schema
from shelfmark.quality import queries as quality
from shelfmark.reports import queries as reports
from shelfmark.rules import queries as rules
from shelfmark.warehouse import queries as warehouse

_MODULES = (
    refresh,
    star_schema,
    ingest,
    bronze,
    warehouse,
    rules,
    features,
    models,
    quality,
    monitoring,
    reports,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return every public entry point whose only required parameters are ``spark`` and ``data_dir``."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and _is_job(function)
    }


def _is_job(function: Callable[..., DataFrame]) -> bool:
    parameters = inspect.signature(function).parameters.values()
    required = [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
    return required == ["spark", "data_dir"] and not function.__name__.startswith("_")

"""Registry of batch jobs, keyed by name.

A job is a function ``job(spark, source, ...) -> DataFrame`` whose other parameters all have
defaults. Jobs in the modules of ``maintenance``, ``plans`` and ``models`` are discovered
automatically and exposed through the CLI.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from hearthbook import maintenance, models, plans

_MODULES = [
    importlib.import_module(module.name)
    for package in (maintenance, plans, models)
    for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    if not module.name.endswith("_sql")
]


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function, eval_str=True)
    required_params = [
        name
        for name, param in signature.parameters.items()
        if param.default is param.empty
    ]
    return (
        required_params == ["spark", "source"]
        and signature.return_annotation is DataFrame
    )


JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and _is_job(function)
}

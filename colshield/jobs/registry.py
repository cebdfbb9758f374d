"""Job discovery and lookup by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from colshield import jobs

Job = Callable[..., DataFrame]


def all_jobs() -> dict[str, Job]:
    """Return this package's public functions whose first parameters are ``spark`` and ``data_dir``, keyed by name."""
    module_infos = pkgutil.iter_modules(jobs.__path__, prefix=f"{jobs.__name__}.")
    modules = [
        importlib.import_module(module_info.name) for module_info in module_infos
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }

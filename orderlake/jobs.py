"""Registry of queries and jobs: public functions whose first parameters are spark and source."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator

from orderlake import plans, streaming


def _discover_jobs(package) -> Iterator[tuple[str, Callable]]:
    for module_info in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            leading_params = list(inspect.signature(function).parameters)[:2]
            is_local_public = (
                function.__module__ == module.__name__ and not name.startswith("_")
            )
            if is_local_public and leading_params == ["spark", "source"]:
                yield name, function


JOBS: dict[str, Callable] = dict(
    sorted([*_discover_jobs(plans), *_discover_jobs(streaming)])
)

"""Job discovery for the CLI."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from tillroll import plans, streaming


def discover_jobs() -> dict[str, Callable]:
    """Return jobs by name: the public functions in job modules whose first parameters are `spark` and `data_dir`."""
    module_names = [
        module_info.name
        for package in (plans, streaming)
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        )
    ]
    modules = [
        import_module(name) for name in module_names if name != "tillroll.plans.feeds"
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }

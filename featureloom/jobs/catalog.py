"""Job discovery for the CLI."""

import importlib
import inspect
import pkgutil

from featureloom import jobs
from featureloom.jobs.base import Job


def discover_jobs() -> dict[str, Job]:
    """Return all functions in this package decorated with ``@job``, keyed by name."""
    module_names = (
        f"{jobs.__name__}.{info.name}" for info in pkgutil.iter_modules(jobs.__path__)
    )
    return {
        name: member
        for module in map(importlib.import_module, module_names)
        for name, member in vars(module).items()
        if inspect.isfunction(member) and hasattr(member, "columns")
    }

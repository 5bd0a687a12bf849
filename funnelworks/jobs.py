"""Job discovery and lookup by name."""

import inspect
import pkgutil
from collections.abc import Callable
from functools import cache
from importlib import import_module

from pyspark.sql import DataFrame

from funnelworks import analytics, learning, plans, quality, streaming

Job = Callable[..., DataFrame]

_PACKAGES = (plans, quality, analytics, streaming, learning)


@cache
def all_jobs() -> dict[str, Job]:
    """Discover all public functions that take `spark` and `source` and return a DataFrame."""
    jobs = {}
    for package in _PACKAGES:
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, member in vars(import_module(module_info.name)).items():
                if not name.startswith("_") and _is_job(member):
                    jobs[name] = member
    return jobs


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member):
        return False
    signature = inspect.signature(member)
    takes_source = list(signature.parameters)[:2] == ["spark", "source"]
    return takes_source and signature.return_annotation is DataFrame

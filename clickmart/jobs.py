"""Job discovery.

A job is a public function whose first parameters are ``spark`` and ``data_dir`` and whose return
annotation is ``DataFrame``.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from clickmart import plans, streaming

Job = Callable[..., DataFrame]


def all_jobs() -> dict[str, Job]:
    """Return all batch and streaming jobs, keyed by name and ordered by module."""
    modules = (
        importlib.import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        )
    )
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if _is_job(job)
    }


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    signature = inspect.signature(member)
    has_job_params = list(signature.parameters)[:2] == ["spark", "data_dir"]
    return has_job_params and signature.return_annotation is DataFrame

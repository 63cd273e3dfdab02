"""Discovery of the queries and streaming jobs exposed by the CLI."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable, Iterator
from importlib import import_module

from pyspark.sql import DataFrame

from patronage import incremental, jobs, models, plans, streaming
from patronage.streaming.runner import StreamJob


def _iter_public_definitions() -> Iterator[tuple[str, object]]:
    for package in (plans, jobs, incremental, streaming, models):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, value in vars(import_module(module_info.name)).items():
                if (
                    not name.startswith("_")
                    and getattr(value, "__module__", None) == module_info.name
                ):
                    yield name, value


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions whose first two parameters are ``spark`` and ``data_dir``, keyed by name."""
    return {
        name: value
        for name, value in _iter_public_definitions()
        if inspect.isfunction(value)
        and list(inspect.signature(value).parameters)[:2] == ["spark", "data_dir"]
    }


def discover_stream_jobs() -> dict[str, type[StreamJob]]:
    """Return the concrete streaming job classes, keyed by target table name."""
    return {
        value.name: value
        for _, value in _iter_public_definitions()
        if inspect.isclass(value)
        and issubclass(value, StreamJob)
        and not inspect.isabstract(value)
    }

"""Named query registry. Each query takes a session and a data directory and returns a DataFrame."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from tillhouse.analysis import queries as analysis
from tillhouse.identity import queries as identity
from tillhouse.incremental import queries as incremental
from tillhouse.learning import queries as learning
from tillhouse.plans import queries as plans
from tillhouse.quality import queries as quality
from tillhouse.reports import queries as reports
from tillhouse.streaming import queries as streaming

_MODULES = (
    plans,
    reports,
    analysis,
    quality,
    incremental,
    streaming,
    identity,
    learning,
)


def _discover_queries(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in a package's `queries` module, keyed by name."""
    return {
        name: query
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and inspect.getmodule(query) is module
        and name[0] != "_"
    }


QUERIES = {
    name: query
    for module in _MODULES
    for name, query in _discover_queries(module).items()
}


def describe_queries() -> str:
    """Render the docstrings of all queries as a Markdown page."""
    blocks = [
        "# Named queries",
        "This page is the output of `python -m tillhouse queries`.",
    ]
    for module in _MODULES:
        blocks += [f"## {module.__package__}", inspect.getdoc(module)]
        for name, query in _discover_queries(module).items():
            blocks += [f"### {name}", inspect.getdoc(query)]
    return "\n\n".join(blocks)

"""Query registry: the public functions of the query modules, keyed by name."""

from inspect import getmembers, isfunction

from liftworks.queries import (
    analysis,
    assignment,
    behavior,
    ingest,
    marts,
    models,
    quality,
    streams,
    summaries,
)

_MODULES = (
    ingest,
    marts,
    behavior,
    assignment,
    analysis,
    summaries,
    quality,
    streams,
    models,
)

QUERIES = {
    name: function
    for module in _MODULES
    for name, function in getmembers(module, isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

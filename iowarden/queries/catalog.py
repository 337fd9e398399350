"""Registry of all queries by name, used by the CLI."""

import inspect

from iowarden.queries import (
    evaluation,
    features,
    ingest,
    sampling,
    saved_models,
    streams,
    training,
    tuning,
)

QUERIES = {
    name: function
    for module in (
        ingest,
        features,
        sampling,
        training,
        tuning,
        evaluation,
        saved_models,
        streams,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

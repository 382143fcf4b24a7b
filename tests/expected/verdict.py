"""Validate a query's output using the reference implementation or check function of the same name."""

from tests.compare import assert_same_rows
from tests.expected import (
    analytics,
    estimates,
    features,
    ingestion,
    live,
    quality,
    schedule,
    store,
)


def assert_matches_reference(query_name, data, rows):
    if hasattr(estimates, query_name):
        getattr(estimates, query_name)(data, rows)
        return
    modules = (analytics, features, ingestion, live, quality, schedule, store)
    (reference_fn,) = {
        getattr(module, query_name) for module in modules if hasattr(module, query_name)
    }
    assert_same_rows(rows, reference_fn(data))

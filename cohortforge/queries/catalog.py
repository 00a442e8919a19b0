"""Registry of the built-in queries, keyed by name."""

from __future__ import annotations

import inspect

from cohortforge.queries import (
    clustering,
    cohorts,
    deliveries,
    estimates,
    features,
    loading,
    outside_files,
    patient_lists,
    phenotyping,
    scoring,
    validation,
)

_QUERY_MODULES = (
    loading,
    outside_files,
    phenotyping,
    patient_lists,
    cohorts,
    features,
    clustering,
    scoring,
    validation,
    estimates,
    deliveries,
)

# Every public function defined in a query module is registered as a query.
QUERIES = {
    name: function
    for module in _QUERY_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

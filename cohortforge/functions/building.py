"""Helpers for building large expressions efficiently, since every Column operation is a JVM call."""

from __future__ import annotations

import json
from collections.abc import Callable, Hashable
from functools import lru_cache, wraps
from typing import Any, TypeVar

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit

Built = TypeVar("Built")


def nested_literal(value: Any, data_type: str) -> Column:
    """Encode nested lists and dicts as a single literal; ``lit`` would build one per element."""
    return from_json(lit(json.dumps(value)), data_type)


def built_once(build: Callable[..., Built]) -> Callable[..., Built]:
    """Memoize an expression builder per SparkContext."""

    @lru_cache
    def cached_build(sc: SparkContext, *args: Hashable) -> Built:
        return build(*args)

    @wraps(build)
    def wrapper(*args: Hashable) -> Built:
        return cached_build(SparkContext.getOrCreate(), *args)

    return wrapper

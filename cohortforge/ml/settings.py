"""Settings for the clustering experiment."""

from __future__ import annotations

import math
from dataclasses import dataclass

from cohortforge.errors import TooFewPatientsError

# Scheduling one task costs about as much as one fitting iteration over this many points.
POINTS_PER_TASK_START = 1_000


@dataclass(frozen=True)
class Settings:
    """Hyperparameters for dimensionality reduction and clustering.

    A seeded fit depends on how its points are partitioned, so that is configurable too. ``fit_tasks``
    is the number of partitions, derived by default from the patient count alone. It is increased
    if a task would otherwise get more than ``max_points_per_task`` points.
    """

    components: int = 10
    clusters: int = 3
    seed: int = 6250
    kmeans_iterations: int = 20
    mixture_iterations: int = 100
    mixture_tolerance: float = 1e-3
    fit_tasks: int | None = None
    max_points_per_task: int = 100_000

    def tasks_for(self, num_patients: int) -> int:
        """Return the task count for a fit. The square root balances scheduling overhead against work per iteration."""
        target_tasks = self.fit_tasks or math.ceil(
            math.sqrt(num_patients / POINTS_PER_TASK_START)
        )
        return max(target_tasks, math.ceil(num_patients / self.max_points_per_task))


DEFAULT_SETTINGS = Settings()


def require_min_patients(num_patients: int, min_patients: int) -> None:
    """Raise `TooFewPatientsError` if there are fewer than ``min_patients`` patients."""
    if num_patients < min_patients:
        raise TooFewPatientsError(
            f"This fit needs at least {min_patients} patients, but there are {num_patients}."
        )

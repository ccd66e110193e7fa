"""NumPy helpers for working with runs of consecutive rows within a single task."""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle

# Pickle these helpers by value into task closures, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def expand_runs(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the run index and row index of every row in the given runs."""
    run_ids = np.repeat(np.arange(len(lengths)), lengths)
    return (
        run_ids,
        np.arange(len(run_ids)) + (starts - np.cumsum(lengths) + lengths)[run_ids],
    )


def split_by_budget(costs: np.ndarray, budget: int) -> list[np.ndarray]:
    """Split the indices of `costs` into consecutive batches, each exceeding `budget` by at most its last item's cost."""
    batch_ids = (np.cumsum(costs) - costs) // max(budget, 1)
    return np.split(np.arange(len(costs)), np.flatnonzero(np.diff(batch_ids)) + 1)

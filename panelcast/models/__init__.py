"""Gradient-boosted trees for the mean and the quantiles of future returns.

MLlib's boosted trees have no pinball loss and no leaf penalty, and they fit one model per chain
of jobs, whereas one evaluation here needs forty. :mod:`panelcast.models.pooled` instead grows the
trees of all models in the same passes over the data.

The method follows Friedman, "Greedy Function Approximation: A Gradient Boosting Machine" (2001),
with the loss from Koenker and Bassett, "Regression Quantiles" (1978).
"""

from pyspark import cloudpickle

import panelcast

# Pickle the functions that tasks use by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(panelcast)

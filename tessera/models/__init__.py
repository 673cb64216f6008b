"""MLlib estimators with the settings the jobs use, and helpers to report fitted models as tables.

Functions of this package that run inside tasks travel with the job, so the
executors need its third-party libraries but not the package itself.
"""

import sys

from pyspark import cloudpickle

from tessera.models.estimators import (
    bisecting_kmeans,
    coefficient_table,
    decision_tree_classifier,
    decision_tree_regressor,
    gbt_classifier,
    gbt_regressor,
    kmeans,
    linear_regression,
    logistic_regression,
    random_forest_classifier,
    random_forest_regressor,
    training_trace,
)

__all__ = [
    "bisecting_kmeans",
    "coefficient_table",
    "decision_tree_classifier",
    "decision_tree_regressor",
    "gbt_classifier",
    "gbt_regressor",
    "kmeans",
    "linear_regression",
    "logistic_regression",
    "random_forest_classifier",
    "random_forest_regressor",
    "training_trace",
]

cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Shipping Python functions to executors.

Modules whose functions run inside Python workers (mapInPandas,
applyInPandas, state functions) register themselves here, so their code is
pickled by value and executors need no installed copy of this package.
"""

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])

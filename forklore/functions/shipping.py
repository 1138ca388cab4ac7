"""Ship Python helpers that run on executors together with their code.

Pandas UDFs and `mapInPandas` functions are pickled on the driver. Registering
their package for pickling by value sends the code itself, with whatever it uses from
this package, so executors need no installed copy.
"""

from __future__ import annotations

import pickle
import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name.partition(".")[0]])


class Shipped:
    """A value for `SparkContext.broadcast`, which by itself names classes instead of sending
    them. Executors read the value, with its code, and not this wrapper."""

    def __init__(self, value: object):
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)

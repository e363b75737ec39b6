"""Make worker-side functions of this package independent of its install.

Functions that run inside pandas-backed operators are pickled by value, so
executors need only pandas, numpy and pyarrow, not this package on their
path. (Shipping the package with ``--py-files`` works as well.)
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])

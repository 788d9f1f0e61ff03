"""Ship Python helpers used inside Spark tasks by value.

Pandas UDFs and ``mapInArrow`` functions defined in this package are pickled
with their module's code, so executors only need NumPy, pandas and PyArrow,
not an installed copy of this package.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    """Register the top-level package of ``module_name`` to be pickled by value.

    Registering the package covers every submodule, including helper
    modules that task functions reference (for example the pixel kernels).
    """
    package = sys.modules.get(module_name.split(".")[0])
    if package is not None:
        try:
            cloudpickle.register_pickle_by_value(package)
        except ValueError:
            pass

"""Ship this package's task functions by value.

Functions passed to `mapInPandas` / `applyInPandas` are pickled with the task. Registering the
package for by-value pickling means executors run them without having the package installed.
"""

from __future__ import annotations

import sys

_done = False


def ship_by_value() -> None:
    global _done
    if _done:
        return
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__package__])
    _done = True

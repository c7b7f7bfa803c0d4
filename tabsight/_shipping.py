"""Ship task-side Python code with the job.

Modules whose functions run inside Spark tasks (``mapInPandas``,
``applyInPandas``) are pickled by value, so executors need not have the
package installed.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])

"""gamelake: Spark-native analytics for a game back end.

Turns the API's request log into validated player actions, publishes them as
JSON events, splits the event topic into typed Parquet tables (batch and
Structured Streaming), keeps player state (inventories, wallets, guild rosters,
current guilds) and answers business questions over all of it, using only the
public DataFrame / Spark SQL APIs.

The package registers itself with PySpark's cloudpickle to be pickled by
value: the Python functions it hands to ``mapInPandas`` and
``applyInPandasWithState`` then travel with the task, so Python workers need
no installed copy of the package.
"""

import sys as _sys

try:
    from pyspark import cloudpickle as _cloudpickle
    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]

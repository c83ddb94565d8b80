"""tablewash: batch cleaning, normalising and summarising of tables on Spark.

The library is a set of plain functions:

* ``tablewash.functions`` -- ``Column -> Column`` expressions (trimming, field
  splitting, title case, date and person-name normalisation, value mapping);
* ``tablewash.operators`` -- ``DataFrame -> DataFrame`` operators (routing,
  exploding lists, per-key aggregates, one row per key, foreign-key checks,
  sketches and user-function wrappers);
* ``tablewash.sources`` -- reading delimited text, writing text and tables,
  stage snapshots, datasets, views and backups;
* ``tablewash.plans`` -- the end-to-end jobs built from the above, for the
  award-nomination, college-enrolment and fast-food domains;
* ``tablewash.streaming`` -- incremental versions of two jobs on Structured
  Streaming.

Everything composes with ``DataFrame.transform`` and stays inside Catalyst
expressions unless a user function is the point of the operator.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "session"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python functions of this package that run on executors (Arrow-batched
# helpers and user-function wrappers) are shipped by value, so executors
# need pyspark, pandas and numpy but not this package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])

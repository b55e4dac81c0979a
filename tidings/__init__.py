"""tidings: Spark jobs for the data work behind news title generation.

The package turns raw article corpora, inference requests, trainer logs and
predicted titles into the tables a title-generation project needs:
seeded splits and epoch schedules, padded training batches, word-level
features, a count-based title model, batch title generation, ROUGE scoring
and learning-curve reports.  Every job is a DataFrame plan; Python runs
only inside Arrow-batched UDFs where no built-in expression fits.

Layout:
    sources/    reading tables and JSON Lines, writing predictions and curves
    functions/  Column-level helpers (strip, tokens, templates, ROUGE parts)
    operators/  DataFrame -> DataFrame building blocks
    plans/      whole jobs and reports composed from the operators
    streaming/  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python UDFs defined in this package are pickled by value, so executors
# run them without having the package installed (shipping it with
# --py-files works as well).
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])

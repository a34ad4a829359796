"""ordscale: rate large tables of short texts on an ordered scale with Spark.

The package is a library of DataFrame operators for the whole workflow of an
ordinal text-rating project: normalising noisy posts and labels, resolving
duplicate and conflicting annotations with an audit trail, reproducible
stratified splits, TF-IDF and embedding features, linear and order-aware
models, exact threshold calibration, evaluation, and validated prediction files.

Layout:

* ``functions``  Column -> Column scalars (text, labels, scores, times).
* ``sources``    readers and writers at the edge of a job.
* ``operators``  DataFrame -> DataFrame building blocks (cleaning, splits,
                 features, models, calibration, metrics, reports).
* ``plans``      table-level jobs that read a folder of tables and return a
                 DataFrame; every registered query is one of these.
* ``streaming``  Structured Streaming versions of the incremental jobs.
"""

import sys

from pyspark import cloudpickle

from ordscale.scale import DEFAULT_SCALE, Scale

# Functions shipped to Python workers (UDFs, mapInPandas kernels) are pickled
# by value, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["DEFAULT_SCALE", "Scale"]

"""strandline: cohort DNA sequencing analytics on Apache Spark.

Reads, alignments, gVCF records and joint-called cohort files are handled as
Spark DataFrames.  The package is split into

* ``sources``   -- typed loaders for the cohort tables and text-format sinks,
* ``functions`` -- column expressions shared by the operators (allele typing,
  genotype text, CIGAR walking, Phred decoding, flag bits),
* ``operators`` -- ``DataFrame -> DataFrame`` building blocks per domain,
* ``plans``     -- runnable jobs of ``(spark, root)`` that load tables and
  chain operators, one per reported query,
* ``streaming`` -- Structured Streaming jobs for data that arrives over time.
"""

__version__ = "0.1.0"

import sys as _sys

try:
    from pyspark import cloudpickle as _cloudpickle

    # Functions handed to Spark (grouped-map and Arrow kernels) travel to the
    # Python workers by value, so executors need no installed copy of the package.
    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass

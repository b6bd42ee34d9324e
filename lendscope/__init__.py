"""Lendscope: analytics for library checkout counts on Apache Spark.

* :mod:`lendscope.sources` reads exports and tables, and writes results.
* :mod:`lendscope.functions` contains column expressions.
* :mod:`lendscope.operators` contains reusable DataFrame transformations.
* :mod:`lendscope.plans` contains the analyses, each taking and returning a DataFrame.
* :mod:`lendscope.models` contains the machine learning models.
* :mod:`lendscope.jobs` contains the batch jobs that write tables.
* :mod:`lendscope.streaming` contains the streaming jobs.
"""

__version__ = "0.1.0"

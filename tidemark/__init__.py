"""tidemark: a PySpark engine for archives of ocean-sensor time series.

Every operator takes all sensor streams at once as DataFrames keyed by
``stream_id`` and returns DataFrames; the heavy work is planned by Catalyst
and executed by Spark. Sub-packages:

* ``sources``   - readers and flatteners for the landed raw tables
* ``functions`` - column expressions (time codecs, identifiers, names, sizes)
* ``operators`` - table-level operators (loading, availability, catalogs ...)
* ``plans``     - end-to-end jobs that read a warehouse folder and write results
* ``streaming`` - Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"

"""chainlens: semantic search, concept scoring and property-graph analytics over
supply-chain tables, written as Spark DataFrame jobs.

Sub-packages:

* ``sources``   -- declared table schemas, readers and file listings
* ``functions`` -- column expressions: vector distances, the hashing text encoder,
  date parsing and label normalisation
* ``operators`` -- reusable DataFrame-to-DataFrame building blocks (search, concept
  scoring, table maintenance, audits, the property graph, similarity joins, ...)
* ``plans``     -- the named analytical jobs, each a function of ``(spark, root)``
  where ``root`` is the folder holding the tables as ``<name>.parquet``
* ``streaming`` -- Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"

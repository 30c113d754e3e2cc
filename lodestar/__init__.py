"""lodestar: text-corpus and impact-record analytics on Apache Spark.

Subpackages:

* ``lodestar.functions`` - native column expressions (tokenizing, number
  parsing, great-circle distance);
* ``lodestar.sources`` - readers for text folders and JSON array deliveries;
* ``lodestar.operators`` - DataFrame-in, DataFrame-out analyses;
* ``lodestar.plans`` - ready-made queries over a folder of tables and the
  batch jobs that write them as tables;
* ``lodestar.streaming`` - incremental ingestion of delivered JSON files.
"""

__version__ = "0.1.0"

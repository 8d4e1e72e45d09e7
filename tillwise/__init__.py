"""Retail analytics on Apache Spark.

The package is organized in layers, each depending only on those listed before it:

* ``functions``: column expressions, such as revenue, regions and seasons.
* ``sources``: I/O for files, SQL databases and the warehouse directory that jobs write to.
* ``operators``: DataFrame transformations that implement all of the analytics logic.
* ``plans``: batch jobs that read data, apply operators and publish tables.
* ``streaming``: Structured Streaming jobs that update tables incrementally.
* ``queries``: predefined reports that take a SparkSession and a data directory.
"""

__version__ = "0.1.0"

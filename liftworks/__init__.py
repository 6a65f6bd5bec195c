"""Event collection, conversion funnels and A/B decisions on Apache Spark.

``functions``  scalar SQL expressions and small numerical kernels
``operators``  DataFrame transformations
``sources``    schemas, readers and output tables
``plans``      end-to-end batch jobs
``streaming``  Structured Streaming versions of the batch jobs
``queries``    predefined queries over a directory of Parquet tables
"""

__version__ = "0.1.0"

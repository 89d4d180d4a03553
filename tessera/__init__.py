"""tessera: Spark-native analytics over tagged catalogs, review text and vectors.

The library is organised by layer:

* ``sources``    -- reading tables, CSV round trips and seeded synthetic samples.
* ``functions``  -- column expressions (tokenizing, tag splitting, vector algebra).
* ``operators``  -- DataFrame -> DataFrame building blocks and ``pyspark.ml`` models.
* ``plans``      -- end-to-end jobs over a folder of Parquet tables.
* ``streaming``  -- Structured Streaming jobs that keep tables current.
"""

__version__ = "0.1.0"

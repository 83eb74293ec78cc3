"""ledgerlens: sales analytics, data-quality checks and a text-to-SQL knowledge
pipeline, written as PySpark DataFrame jobs.

Subpackages:

* ``sources``   -- declared table schemas, typed reads and writes, catalog helpers
* ``functions`` -- shared column expressions (exact rounding, text hashing, embeddings)
* ``operators`` -- the analytics, quality checks and knowledge operators
* ``plans``     -- runnable jobs that load tables from a folder and call the operators
* ``streaming`` -- Structured Streaming versions of the feed merge and monthly totals
"""

__version__ = "0.1.0"

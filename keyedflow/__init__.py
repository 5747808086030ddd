"""keyedflow: keyed event streams and the tables they imply, as Spark DataFrame jobs.

Every operator is a plain function from DataFrames to a DataFrame. The same
functions serve batch reads of a topic dump and, where the semantics allow,
Structured Streaming micro-batches.
"""

__version__ = "0.1.0"

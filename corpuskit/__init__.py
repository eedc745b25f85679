"""corpuskit: text-corpus preparation, modelling and evaluation jobs written as Spark DataFrame plans.

Every job is a function from DataFrames (or table paths) to DataFrames. Work is expressed with the
DataFrame API so that Catalyst prunes columns, pushes filters into Parquet scans and plans partial
aggregates; Python runs only inside Arrow-batched functions where no built-in expression fits.
"""

__version__ = "0.1.0"

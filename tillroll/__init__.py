"""tillroll: Spark jobs for small-business analytics.

Five domains share one set of operators: a diner's loyalty scheme, a pizza
delivery service, a streaming-subscription service, a bank's node allocations
and ledger, and a retailer's weekly sales slices.  Every analysis is a
function from DataFrames to a DataFrame built from Spark's own expressions, so
Catalyst prunes columns, pushes filters into the Parquet scan and picks the
join strategy.
"""

__version__ = "0.1.0"

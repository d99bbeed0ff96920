"""kerbside: batch and streaming analytics for street-side sensor readings and text corpora.

Every operator is a function from DataFrames to a DataFrame built from Spark's own
expressions, so Catalyst plans, prunes and pushes down the work and the jobs scale out
with the cluster. See the README for the list of operators and jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]

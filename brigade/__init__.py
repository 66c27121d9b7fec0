"""brigade: restaurant and cloud-kitchen operations analytics on Spark.

Metrics, operational jobs (order intake, status changes, stock, dispatch and
the nightly close), data-quality checks and change auditing, all written as
DataFrame plans over the chain's raw exports.
"""

__version__ = "0.1.0"

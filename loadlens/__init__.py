"""loadlens: load-test result analytics on Spark.

Reads request samples, server monitoring lines and build metadata from many CI
builds and computes per-request latency percentiles and error rates, gap-filled
time series, response-code breakdowns, per-server CPU summaries, build-to-build
comparisons with regression verdicts and trends across releases.  Every
function takes and returns Spark DataFrames; reading and writing stay at the
edges (``loadlens.sources`` and ``loadlens.plans``).
"""

__version__ = "0.1.0"

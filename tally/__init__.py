"""tally: election results files, reshaped and analysed on Spark.

Reads wide polling-station results (one line per station, a repeated block of
columns per candidate), turns them into a long table in one pass, in batch or
as a stream, and answers the questions the results are for: totals, shares,
turnout, rankings, leaders, margins, strongholds and data-quality checks.
"""

__version__ = "0.1.0"

"""Activity analytics for code-hosting exports, on Apache Spark.

Exports of repositories, commits, pull requests and issues are loaded into bronze tables, cleaned
into silver, and aggregated into a gold star schema. The main output is a repository leaderboard
scored from 0 to 100.
"""

__version__ = "0.1.0"

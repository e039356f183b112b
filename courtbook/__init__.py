"""courtbook: basketball play-by-play analytics on Spark.

Stored game pages and a commentary message feed become one ordered, parsed play
log per game; box scores, playing time, plus-minus, standings, ratings and
season tables are built from it with DataFrame operations that scale with the
number of games.
"""

__version__ = "0.1.0"

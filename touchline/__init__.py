"""touchline: football results and betting-odds analytics on Spark.

The library turns landed season files of match results into clean match
tables, league standings with promotion history, pre-match form features,
head-to-head and value-bet back-tests, goal models and a results store.
Every step is a DataFrame transformation that Spark plans and distributes.
"""

__version__ = "0.1.0"

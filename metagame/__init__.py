"""Tournament metagame analytics on Spark.

The package turns delivered tournament documents, crawled results-site pages and card pages into
typed tables (tournaments, deck cards, matches, card catalog) and answers metagame questions over
them: which exact deck wins in each season, which cards are played, how decks and cards fare
against each other, and how the feed itself behaves. Every job is a function from DataFrames to a
DataFrame, so Catalyst plans it and the work scales with the cluster.
"""

__version__ = "0.1.0"

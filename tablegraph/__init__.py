"""tablegraph: profile tables and analyse the bipartite networks inside them, on Spark.

The package reads raw comma-separated directory lines or landed tables, cleans them by
rule, profiles every column, turns two id columns into a property graph and reports
PageRank leaders and connected components.  Every operator is a DataFrame
transformation built from Spark's own functions; the only driver-side loops are the
two iterative graph algorithms, which checkpoint each round.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]

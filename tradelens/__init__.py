"""tradelens: bilateral goods-trade analytics on Apache Spark.

The package turns landed annual bilateral flow files into a year-partitioned
Parquet star schema, classifies products by technology content, and computes
trade indicators (market share, revealed comparative advantage, intra-industry
trade, concentration, compound growth, balances, rankings and reconciliation
against declared totals) for every member, partner and year of a trade bloc in
one distributed job.

Layout:
    sources    readers and writers of the landed and stored tables
    functions  column expressions shared by the operators
    operators  DataFrame-in, DataFrame-out building blocks
    plans      ready-made jobs over a folder of landed tables
    streaming  incremental maintenance of the star as flow rows land
"""

__version__ = "0.1.0"

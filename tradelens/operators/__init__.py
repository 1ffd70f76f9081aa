"""DataFrame-in, DataFrame-out building blocks of the trade analytics.

Every operator is a lazy composition of built-in Spark expressions; none
collects to the driver or calls Python per row. Small dimension tables
(members, product catalogue, categories) join through Spark's size-checked
broadcast: the planner broadcasts them only when their measured size is
under ``spark.sql.autoBroadcastJoinThreshold`` and falls back to a shuffle
join otherwise.
"""

"""eventflow: clickstream refinement on Spark.

Raw keyed JSON messages are landed losslessly in Bronze, checked against row
rules, split into a deduplicated Silver table and a quarantine table with every
reject reason, validated as a table, and summarised into daily Gold tables.
Every step is a DataFrame transformation, so the same code serves batch jobs
and Structured Streaming queries.
"""

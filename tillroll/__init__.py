"""tillroll: a PySpark retail analytics engine.

It turns a grocery chain's raw sales, customer, employee and product tables
into a cleaned, day-partitioned star schema, builds sales, salesperson and
customer-behaviour marts, answers dashboard questions, segments customers by
recency, frequency and monetary value, and recommends products from purchase
history.  Everything runs as Spark DataFrame / SQL / MLlib jobs.
"""

__version__ = "0.1.0"

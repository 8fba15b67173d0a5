"""starmart: a Spark-native star-schema warehouse and sales-report library.

It loads flat sale records (delivered CSV text, Parquet or JDBC), validates them,
builds a star schema of customers, sellers, products, stores and suppliers with
repeatable dense surrogate keys, and publishes sales reports and analyses.  Every
step is a DataFrame transformation that Spark plans and distributes.
"""

__version__ = "0.1.0"

"""salesmart: a sales reporting pipeline on Spark.

Raw order, product and customer files are landed as bronze tables, cleaned and
deduplicated into silver, and joined and aggregated into gold profit tables
and reports. Every step is a DataFrame or Column function; ``salesmart.jobs``
wires them to inputs and tables.
"""

__version__ = "0.1.0"

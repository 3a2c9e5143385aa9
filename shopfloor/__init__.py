"""shopfloor: overall equipment effectiveness (OEE) analytics on Spark.

Loads the raw export of a manufacturing execution system (production runs,
downtime events and their catalogues), models it as a star schema, computes
availability, performance, quality and OEE for every run, checks keys and
domains, and answers plant-level questions (efficiency by machine, shift,
line and month, bottlenecks, the downtime Pareto, MTBF/MTTR).

Everything is a function from DataFrames to DataFrames; only
``shopfloor.sources`` touches storage and nothing collects a fact table.
"""

__version__ = "0.1.0"

"""hearth: profiling, cleaning, cohort reporting and classification of cardiac exam
records on Spark.

Every operator takes and returns Spark DataFrames and is written with the DataFrame API,
Spark SQL expressions and MLlib, so the same code runs on a laptop and on a cluster.
The ``plans`` package wires the operators into the registry's jobs; ``streaming`` keeps
curated tables current from a stream of deliveries.
"""

__version__ = "0.1.0"

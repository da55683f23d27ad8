"""lendsight: loan-default analytics on Spark.

Ingests raw lending extracts, profiles and cleans them, rolls customer
histories up, builds a star schema with segments, risk flags and default-rate
marts, and trains, tunes, compares and explains default-prediction models with
Spark MLlib.
"""

__version__ = "0.1.0"

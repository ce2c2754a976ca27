"""retainlab: profile, clean, encode and model founder-retention tables on Spark.

Every operator is a DataFrame-to-DataFrame function or a small fitted state
built from Spark aggregates. Nothing but fitted statistics, category levels
and model parameters is brought to the Spark driver.
"""

__version__ = "0.1.0"

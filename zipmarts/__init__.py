"""zipmarts: civic records landed, staged and rolled up by ZIP code on Spark.

Business licenses, service requests and tax lots are landed as yearly
snapshots, typed and kept current as keyed tables, then aggregated per ZIP to
compare complaint volume with business density and the built environment.
"""

__version__ = "0.1.0"

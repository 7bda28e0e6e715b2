"""ledgerlens: customer-portfolio gain reporting on Apache Spark.

Reads a monthly customer-movement ledger mirrored in several warehouses, extracts and
consolidates it, normalizes sales channels, rolls gains up by month and segment, and builds
allocation, quality, performance and account reports, all as Spark DataFrame plans.
"""

__version__ = "0.1.0"

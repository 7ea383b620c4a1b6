"""tillcast: point-of-sale bills to sales forecasts and shift plans, on Spark.

Every job takes DataFrames of all tenants at once; the tenant id ``client_id``
is a key column in every grouping, window and join, so one Spark plan serves
any number of restaurant locations.
"""

__version__ = "0.1.0"

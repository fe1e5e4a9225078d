"""parcelscope: order-fulfilment analytics for a marketplace, built on Spark.

Raw marketplace exports (orders, items, payments, reviews, customers, sellers,
products, geolocation, category translations and scoring requests) are cleaned,
joined into one row per order, profiled, analysed, and used to train, evaluate,
apply and explain late-delivery models.  Every step is a DataFrame-in,
DataFrame-out operator, so Catalyst plans it and executors run it.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]

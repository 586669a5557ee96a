"""weeklens: weekly vendor and product performance analytics on Spark.

Raw vendor exports (long rows and wide cells) become one deduplicated weekly fact
table; scorecards, commentary, forecasts, forecast accuracy and dashboard tables are
derived from it. Every operator is a DataFrame transformation; whole jobs live in
``weeklens.plans`` and take ``(spark, folder)``.
"""

__version__ = "0.1.0"

"""costlens: multi-cloud cost analytics on Spark.

Billing exports and billing lines become one canonical cost table; every
report (KPIs, rankings, monthly trends, shares, anomalies, forecasts, saving
rules, insights and answers to cost questions) is a lazy DataFrame function
over it. Operators live in ``costlens.operators``, file ingestion in
``costlens.sources`` and ``costlens.plans``, continuous variants in
``costlens.streaming``, and ready-made ``(spark, tables_dir)`` jobs in
``costlens.jobs``.
"""

__version__ = "0.1.0"

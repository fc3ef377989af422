"""receiptlake: load and report on receipt-scanning rewards exports with Spark.

Raw JSON-lines exports of members, brands and scanned receipts are parsed,
validated and normalised into four typed tables (users, brands, receipts,
items), loaded as versioned Parquet tables, checked for data quality and
summarised in business reports.  See the README for the job list.
"""

__version__ = "0.1.0"

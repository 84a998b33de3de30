"""brickyard: a Spark-native sales warehouse for CRM and ERP feeds.

Six raw feeds (customers, product versions and sales lines from a CRM;
demographics, locations and product categories from an ERP) are loaded into a
raw layer (bronze), cleaned and conformed into a cleaned layer (silver), and
published as a star schema (gold): two dimensions with dense surrogate keys and
one sales fact.  Every layer can be inspected with reusable data-quality
checks, and the gold layer feeds a set of business reports.

All work is expressed with DataFrame operations so that Catalyst and adaptive
query execution plan it; nothing is collected to the driver except small,
size-bounded summaries.

Sub-packages:

* ``functions`` - ``Column -> Column`` cleansing rules (trimming, code maps,
  key conforming, date parsing, amount and price repair).
* ``operators`` - ``DataFrame -> DataFrame`` building blocks (latest record per
  key, validity ranges, dense surrogate keys, skew-aware joins, top-k with
  ties, data-quality checks, profiles).
* ``sources`` - feed readers (Parquet or CSV with a declared schema) and the
  versioned table store behind the three layers.
* ``plans`` - the warehouse jobs: bronze load, silver cleaning, gold
  publishing, checks and reports.
* ``streaming`` - Structured Streaming versions of the sales cleaning and of
  the daily revenue totals.
"""

__version__ = "0.1.0"

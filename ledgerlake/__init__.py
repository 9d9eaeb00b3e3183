"""ledgerlake: a Spark-native medallion pipeline for messy multi-client transaction feeds.

Bronze jobs repair and shred landed XML fragments, commented JSON documents and
annotated CSV exports; silver jobs conform them into six typed tables that keep
every financial record and flag suspect ones; gold jobs report revenue, product
sales, refunds and data quality.  Every step is a DataFrame -> DataFrame function
built from Spark's own expressions, so Catalyst plans and distributes the work.
"""

__version__ = "0.1.0"

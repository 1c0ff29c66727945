"""ledgerline: batch and streaming transaction enrichment on Spark DataFrames.

The library turns a raw transaction feed and a customer dimension into an
enriched, loaded table: recent positive transactions joined to active
customers, tagged with a customer tier, a status and the run time, counted
as valid or invalid in the same pass as the write, and checked after the
load.  Around that job it offers the data-quality, versioning, reporting,
skew-handling and streaming jobs a data team runs next to it.

Every function builds a lazy DataFrame plan from public PySpark APIs; only
sinks and whole jobs run actions.  The caller owns the SparkSession.
"""

__version__ = "0.1.0"

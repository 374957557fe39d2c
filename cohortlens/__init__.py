"""Clinical cohort analytics on Spark.

Turns raw electronic health record tables into one validated feature row per
patient, computes cohort and cost reports, extracts keyword and TF-IDF features
from clinical notes, trains and evaluates mortality models with MLlib, explains
and audits them, and scores scoring requests in batches or as a stream.

Every operator is a plain ``DataFrame -> DataFrame`` (or ``Column -> Column``)
function so that Catalyst can prune columns, push filters into the Parquet scan
and choose join strategies; the named jobs in :mod:`cohortlens.plans` compose
them over the tables in a data folder.
"""

__version__ = "0.1.0"

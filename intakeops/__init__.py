"""intakeops: document-intake operations as Spark jobs.

Reports, monitors, a cascading purge, OCR routing, file retention, a once-only
manual-review queue and snapshot history over the tables of a scanned-document
intake system.  Every operator is a function from DataFrames to DataFrames
with an explicit run time ``as_of``; destructive work is first planned as a
table and applied only on request.
"""

__version__ = "0.1.0"

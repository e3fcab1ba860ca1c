"""Portfolio analytics on Spark.

Distributed DataFrame jobs for a portfolio of development projects and the
completion reports written about them: paged API replay into bronze, silver
and gold tables, profiling and dashboard aggregates, an outcome classifier with
leakage checks, report chunking and embedding, question answering by cosine
retrieval with pluggable models, answer judging, and reports over the
platform's operational logs, in batch and streaming form.
"""

__version__ = "0.1.0"

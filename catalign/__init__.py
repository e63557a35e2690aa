"""catalign: standardize free-text record columns against official catalogs on Spark.

Job titles are matched to an occupation catalog by vector cosine, place names to
a gazetteer by alias, exact and fuzzy lookup, and education levels to an
official scale by synonym, substring and fuzzy rules. Every match carries a
method and a score; quality KPIs, review queues, summaries and rankings are
DataFrame operations over the standardized table.
"""

__version__ = "0.1.0"

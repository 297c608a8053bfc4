"""Loyalty-programme analytics and recommendations on Spark.

The package turns raw member, catalog, purchase, browsing, review and marketing
tables into member and product features, engagement scores, content-based and
similar-member recommendations, a blended top-10 list per member, and reports
over all of them.  Every step is a function from DataFrames to a DataFrame, so
Catalyst plans each job as a whole.

Layout:

- ``sources``    typed reads, full-refresh loads, table publishing, seeded
                 stand-in data generation
- ``functions``  column helpers: exact means and percentages, calendar rules,
                 text matching
- ``operators``  the transformations (staging, features, affinity,
                 recommenders, blend, metrics, reports, graph, models)
- ``plans``      end-to-end jobs wiring operators to inputs and outputs
- ``streaming``  Structured Streaming versions of the incremental jobs
"""

from loyaltylens.config import AS_OF, RUN_TS

__all__ = ["AS_OF", "RUN_TS"]

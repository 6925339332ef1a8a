"""eventlab: product analytics and A/B testing on Spark DataFrames.

The library validates and deduplicates incoming product events, keeps an
append-only event log, builds per-user journeys and conversion funnels,
assigns users to experiment arms by a stable hash, tests every experiment
for a change in conversion, decides whether to ship it, and audits the
exported dashboard documents.  Every operator is a plain
``DataFrame -> DataFrame`` function; only the jobs in ``eventlab.plans``
and ``eventlab.streaming`` read or write storage.
"""

__version__ = "0.1.0"

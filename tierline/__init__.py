"""tierline: a layered blog-analytics lakehouse on Apache Spark.

The library turns recorded REST exports of a blog (posts, page views and
taxonomy tables) into raw, bronze, silver and gold layers, checks the silver
tables against declarative data-quality rulesets, validates file-arrival
events in batch or as a stream, and applies vehicle-lookup responses to a
keyed store.  Every step is a DataFrame transformation that Catalyst plans;
Python runs inside tasks only for HTTP calls.

Sub-packages:

* ``functions``  - Column builders (naming, timestamps, JSON values, messages).
* ``operators``  - DataFrame -> DataFrame operators (cleaning, quality rules,
  key validation, latest-per-key, routing, reporting).
* ``sources``    - table readers, writers, the HTTP fetcher and the lookup caller.
* ``plans``      - end-to-end jobs and the named queries built from them.
* ``streaming``  - Structured Streaming forms of key validation and the store.
"""

__version__ = "0.1.0"

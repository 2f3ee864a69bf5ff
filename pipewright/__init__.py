"""pipewright: B2B sales-pipeline analytics on Spark DataFrames.

Layers:

* ``functions`` - column expressions: exact rounding, brackets, UTC dates, text rules.
* ``sources``   - typed readers for the stored tables and the contact feed.
* ``operators`` - DataFrame-to-DataFrame reports, measures, checks and lead transforms.
* ``plans``     - jobs that read tables from a folder, run operators and write sinks.
* ``streaming`` - Structured Streaming jobs over the contact feed.
"""

__version__ = "0.1.0"

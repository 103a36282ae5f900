"""ratewise: a PySpark engine for exchange-rate forecasting panels.

Every operator is a DataFrame-to-DataFrame function keyed by ``series_id``, so
the same code serves one panel or many thousands.  Sub-packages:

* ``sources``   - landed quotes and rates, the stored panel table, run records.
* ``functions`` - column-level building blocks: gap filling, indicators, metrics.
* ``operators`` - panel alignment, features, samples, evaluation, runs, advice.
* ``models``    - distributed forecaster fitting and scoring.
* ``plans``     - composite jobs: rebuild, refresh, back-tests, forecasts.
* ``streaming`` - the same jobs driven by Structured Streaming file sources.
* ``jobs``      - named jobs that read a folder of tables and return a result.
"""

__version__ = "0.1.0"

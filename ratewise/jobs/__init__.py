"""Named jobs: each takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` and returns its result as a DataFrame.  Parameters have the
defaults of the daily production schedule and can be overridden by keyword."""

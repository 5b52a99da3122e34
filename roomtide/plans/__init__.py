"""Ready-made runs over a data folder, each a function of a session and that folder.

The folder holds one Parquet table per name: ``sensor_raw`` and ``sensor_cleaned`` (archived
topics), ``readings`` (the history), ``logger_rows``, and the older system's ``legacy_readings``,
``legacy_averages`` and ``legacy_alerts``. It is only ever read. Plans that run a job give it
fresh outputs in a work folder and return what it wrote there.
"""

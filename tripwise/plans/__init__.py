"""Jobs and reports over a folder of input tables.

Each public function takes ``(spark, data_dir)``, where ``data_dir`` holds ``trip_records``,
``trip_requests`` and ``eta_predictions`` as Parquet, and returns a DataFrame. Jobs that write
(bronze, silver, models, the prediction log) put their output under the session's workspace
(see ``tripwise.workspace``) and return a scan of what they wrote.
"""

"""Jobs and reports over the stored tables.

Every function here takes ``(spark, tables_dir)``: ``tables_dir`` is a folder
holding the stored tables (``tx_raw``, ``holdout_scores``, ``tx_messages``,
``score_requests``, ``model_runs``) as Parquet.  Jobs that write (prepared
tables, models, run history, stream sinks) write below the session's shared
checkpoint folder, each run in a new subfolder.
"""

"""Jobs: functions of ``(spark, data_dir)`` that read the landed tables and return a DataFrame."""

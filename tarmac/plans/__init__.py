"""Jobs: functions of (spark, folder) that read the stored tables and run an analysis."""

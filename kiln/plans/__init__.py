"""The jobs: functions of (spark, data folder) that return DataFrames."""

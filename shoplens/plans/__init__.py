"""The jobs: functions from DataFrames to a DataFrame, with ``run_*`` wrappers over a folder."""

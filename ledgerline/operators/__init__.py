"""Business operators: functions from bank tables (DataFrames) to result DataFrames."""

"""Graph operators: functions that take a Graph or DataFrames and return DataFrames."""

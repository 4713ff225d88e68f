"""Reusable DataFrame operators: panels, storm impact, series windows, forecasting, models,
scenarios and merges. Each takes DataFrames and key names and returns a DataFrame."""

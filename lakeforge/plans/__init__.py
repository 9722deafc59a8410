"""The warehouse, change-capture, forecasting and document jobs, built from the operators."""

"""Time series curve fitting, forecasting and clustering."""

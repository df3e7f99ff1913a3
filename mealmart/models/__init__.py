"""Models trained on the data mart: predictions, forecasts, segments and recommendations."""

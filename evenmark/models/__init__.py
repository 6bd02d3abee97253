"""Model-fitting jobs: iterative scoring, forecasting and clustering."""

"""DataFrame operators: staging, marts, merges, forecasting and checks."""

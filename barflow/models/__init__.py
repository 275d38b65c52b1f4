"""Forecasting models: training, prediction, scoring and the registry. Storage-agnostic, like the operators."""

"""Pipelines that transform feeds into closing rates, features, panels, models and reports."""

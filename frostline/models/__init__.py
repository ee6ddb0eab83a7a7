"""In-house temperature models: features, two baselines, two learned models, a pooled model, scoring and settings.

Spark builds the examples, partitions them by station and horizon, and handles scoring and model selection. Only the
individual fits, on at most one example per calendar day, run in NumPy inside a task. MLlib fits the pooled model.
"""

"""Trained counterparts of the rule-based scores. Only model-sized Spark aggregates are collected to the driver."""

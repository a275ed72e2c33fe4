"""Operators: deduplication, histories, codes, rates, validation, drift, metrics, training and scoring."""

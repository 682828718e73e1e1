"""Fraud classifiers: training with MLlib, storage as plain tables, scoring and Shapley explanations."""

"""Operators for preparing language-model training data, and their ready-made queries."""

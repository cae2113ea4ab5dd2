"""Preprocessing, tree models, cross-validation, grid search and permutation importance."""

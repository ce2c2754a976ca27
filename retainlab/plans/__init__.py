"""Recipes and whole jobs: compositions of operators over the founder tables."""

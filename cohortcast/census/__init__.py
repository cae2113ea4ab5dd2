"""The census extract: its twelve tables, its 43 predictors and its consistency rules."""

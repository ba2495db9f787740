"""A win classifier for cases with an outcome, trained with Spark ML."""

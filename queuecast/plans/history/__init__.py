"""Store and analyse tracked hyperparameter searches and their runs."""

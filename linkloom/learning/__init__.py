"""ML models trained on the link graph and edit history."""

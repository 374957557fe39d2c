"""Model training, evaluation, attribution and scoring on MLlib."""

"""30-day readmission prediction with MLlib: features, training, evaluation and scoring."""

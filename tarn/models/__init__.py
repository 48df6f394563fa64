"""Models trained on full tables, and their evaluation metrics."""

"""Text vectorization and classifier training, tuning and serving with MLlib."""

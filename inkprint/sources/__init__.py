"""Input readers and storage for stages, reports and models."""

"""Jobs of the three workloads: rental questions, measurement features and
training, and sales feed ingestion and analytics."""

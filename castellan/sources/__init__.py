"""Readers and writers: parquet tables, the paged sales feed, the raw JSON zone,
the Avro staging zone, CSV seeds and append-only history tables."""

"""Sales feed: fetched pages to raw JSON and validated Avro staging, and reports."""

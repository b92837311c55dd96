"""End-to-end jobs: the dashboard refresh and its publishing, ingestion of
the raw relations, and the record-table writers."""

"""The sales threshold report and its ingestion jobs, audits and summaries."""

"""End-to-end jobs that take inputs and an output location, and publish tables, models and reports."""

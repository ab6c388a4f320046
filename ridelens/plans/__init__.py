"""End-to-end batch jobs that combine operators, read their inputs and publish their outputs."""

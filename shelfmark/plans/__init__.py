"""End-to-end jobs that share intermediate results and write all outputs to storage."""

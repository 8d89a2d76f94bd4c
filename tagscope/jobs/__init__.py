"""End-to-end jobs that read inputs, run operators and write outputs. All are safe to rerun."""

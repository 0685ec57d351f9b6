"""End-to-end batch jobs that compose the operators and write their results to a workspace."""

"""End-to-end batch jobs that combine sources and operators and write their results."""

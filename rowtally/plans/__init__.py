"""End-to-end jobs that compose operators and save their results."""

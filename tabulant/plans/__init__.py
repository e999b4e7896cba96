"""End-to-end jobs that validate their input, run operators and save the results."""

"""End-to-end jobs that read files or stored tables, apply the operators and write the results."""

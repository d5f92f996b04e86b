"""End-to-end jobs, the scheduler command line and the named queries."""

"""Column expressions. Nothing here shuffles data or starts a job."""

"""End-to-end batch jobs, from input directories to published outputs."""

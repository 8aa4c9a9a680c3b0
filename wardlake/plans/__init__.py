"""End-to-end jobs that read a source folder and store or return tables."""

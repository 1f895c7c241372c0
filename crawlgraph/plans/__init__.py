"""End-to-end jobs that read files and write or maintain tables."""

"""End-to-end jobs that combine operators with file and table I/O."""

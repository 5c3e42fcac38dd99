"""Data sources and storage: bronze files, versioned tables, stream feeds and source extracts."""

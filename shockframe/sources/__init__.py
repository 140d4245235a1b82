"""Input feed readers and result storage in files or SQL tables."""

"""Read and write tables, delivered files and fitted ML stages on any Hadoop-compatible file system."""

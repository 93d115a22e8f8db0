"""Read source exports and store tables and JSON documents on any Hadoop file system."""

"""Table sources and sinks: folders, a Spark catalog or a relational database."""

"""Generic DataFrame operators that Spark does not provide. They contain no incident-specific logic."""

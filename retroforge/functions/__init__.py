"""Native Spark column expressions over reaction and molecule text."""

"""Generic, feed-agnostic DataFrame operators that Spark does not provide."""

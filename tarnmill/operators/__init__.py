"""General-purpose DataFrame operators that Spark lacks, or whose built-in form fails on key skew."""

"""General-purpose time-series and ranking operators that stay parallel under heavy key skew."""

"""General-purpose DataFrame operators designed to stay parallel under key skew."""

"""Building blocks for joins, rankings and searches that stay balanced under heavy key skew."""

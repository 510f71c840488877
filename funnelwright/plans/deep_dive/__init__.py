"""Country deep-dives. Country is a grouping key, so one run covers all countries unless a subset is specified."""

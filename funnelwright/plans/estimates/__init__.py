"""Fast estimates for exploratory analysis, computed from bounded-size sketches and histograms."""

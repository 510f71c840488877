"""Models trained on funnel data: scoring, suggestions, segmentation, forecasting and budget optimization."""

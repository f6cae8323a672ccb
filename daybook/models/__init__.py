"""Models fitted to the source tables for scoring, forecasting, segmentation and effect estimation."""

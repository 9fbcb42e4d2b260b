"""Feature engineering for irregularly sampled vitals: binning, source fusion and dense grids."""

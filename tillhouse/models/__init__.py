"""Models trained on warehouse data. Each trains on data before a cutoff, so later data can be used for evaluation."""

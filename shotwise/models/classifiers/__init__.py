"""Eight families of outlier classifiers. Each shares data passes across all its folds and hyperparameter settings."""

"""Dataset splits, classifiers and evaluation metrics for predicting repeat customers."""

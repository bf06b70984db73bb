"""Feature engineering, linear classifiers and hyperparameter tuning for predicting the top price tier."""

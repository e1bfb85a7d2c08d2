"""Feature engineering, regression and classifier evaluation."""

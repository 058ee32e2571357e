"""Models trained on warehouse data to predict delivery times, low ratings and turnover."""

"""Machine learning models trained on gold sales data for campaigns and planning."""

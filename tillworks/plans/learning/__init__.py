"""Models trained on sales and run history."""

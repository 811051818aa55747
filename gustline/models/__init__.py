"""Models trained on the hourly history: rain, temperature, climate clusters and sensor health."""

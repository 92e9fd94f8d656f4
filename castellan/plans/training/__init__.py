"""Random-forest training on the measurement features, with run history."""

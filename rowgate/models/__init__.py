"""Models trained on the data feeds, for problems that static rules do not cover."""

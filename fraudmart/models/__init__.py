"""Models trained on transactions to detect fraud that the rules do not cover."""

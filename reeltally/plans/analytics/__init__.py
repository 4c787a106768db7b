"""Analytics reports on videos, editors, channels, targets and sales."""

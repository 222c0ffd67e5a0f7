"""One small question per building-block operation, asked of the whole investigation book."""

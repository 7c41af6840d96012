"""Text preprocessing operators for language model training. No other part of the library depends on them."""

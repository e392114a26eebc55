"""Models trained on customer features and labeled fraud cases."""

"""Dashboard tiles and analyst reports."""

"""Statistical models of customer price sensitivity."""

"""Statistical models of demand, prices and unit behaviour."""

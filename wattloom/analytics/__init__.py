"""Market analysis on the silver layer: prices, generation, units and the fleet."""

"""Business rules: revenue, cost, replenishment, customer and market formulas."""

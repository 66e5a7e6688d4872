"""Names that identify the five models in artifact paths, summaries and lists of feature consumers."""

FORECAST = "demand_forecast"
SEGMENTATION = "customer_segmentation"
CHURN = "churn_prediction"
INVENTORY = "inventory_scoring"
TRENDS = "trend_detection"

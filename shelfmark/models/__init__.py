"""Models for demand forecasting, customer segmentation, churn prediction, inventory risk and trend detection."""

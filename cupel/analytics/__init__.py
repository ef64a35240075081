"""Analytics on the models: anomaly detection, RFM scoring, identity resolution and delivery risk."""

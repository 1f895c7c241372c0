"""Spark ML models trained on the link store: spam detection, change forecasting, link prediction, embeddings and topics."""

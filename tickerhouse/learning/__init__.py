"""Machine learning models for sentiment, peer groups, price anomalies and label synonyms."""

"""Statistical and machine learning models for sensors and sites, fitted with aggregations or MLlib."""

"""DataFrame -> DataFrame operators over sensor readings, features, models and surfaces."""

"""DataFrame -> DataFrame operators: profile, clean, quality, features, portfolio, marts, models."""

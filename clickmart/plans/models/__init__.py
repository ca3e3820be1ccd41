"""Models trained on the event archive: recommendations, propensity, segments and forecasts."""

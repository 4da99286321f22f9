"""Models trained on trip data: fares, durations, tips, demand, stands and typical routes."""

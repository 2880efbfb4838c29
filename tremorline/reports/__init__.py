"""Conflict, price, energy, weather and disaster reports, implemented as DataFrame transformations."""

"""Serving layer: build and publish the data for charts, news feeds, search, cards and explanations."""

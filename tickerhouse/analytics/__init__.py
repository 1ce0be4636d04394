"""Analyses of prices, filings, sectors and news, on top of the silver and gold tables."""
